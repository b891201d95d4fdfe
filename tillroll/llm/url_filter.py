"""Rule-based URL filtering, falling back to gradient-boosted trees on lexical features when no rule matches.

Filtering uses only built-in Spark expressions, with no Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from tillroll.llm.expressions import (
    count_matching_chars,
    evaluate_once,
    lower_ascii,
    ratio_or_zero,
    sanitize_text,
)
from tillroll.llm.joins import broadcast_if_small
from tillroll.llm.training import bounded_sample, collect_training_arrays
from tillroll.session import checkpoint_to_shared_dir

MAX_TRAINING_ROWS = 20_000
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
SUFFIX_PRIOR_URLS = 10
# Rarer suffixes are treated as unseen, since their block rates would leak the training labels.
MIN_SUFFIX_URLS = 5

SUFFIX_COLUMNS = ("host_suffix", "path_suffix", "section")
FEATURES = (
    "url_length",
    "host_length",
    "host_depth",
    "path_length",
    "path_depth",
    "digit_ratio",
    "entropy",
    "n_parameters",
    *(
        f"{suffix}_{statistic}"
        for suffix in SUFFIX_COLUMNS
        for statistic in ("share", "block_rate")
    ),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    blocks: bool
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    trees: BoostedTrees
    suffixes: DataFrame
    """Suffix statistics ``(kind, suffix, share, block_rate)`` computed over all labelled URLs."""
    overall_block_rate: float

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_probability`` to the result of ``match_rules``."""
        features_df = _with_features(urls, self.suffixes, self.overall_block_rate)
        return features_df.select(
            *urls.columns, self.trees.probability().alias("block_probability")
        )


def match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``(page_id, url, host, path, rule, blocked)`` using the longest matching rule for each URL.

    ``rule`` and ``blocked`` are null if no rule matches. Block rules win ties on length. All rules are compiled
    into one expression, which suits a curated list of up to a few hundred.
    """
    rule_match = when(
        lit(False), lit(None).cast("struct<rule: string, blocked: boolean>")
    )
    for rule in sorted(rules, key=lambda rule: (len(str(rule)), rule), reverse=True):
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        outcome = struct(
            lit(str(rule)).alias("rule"), lit(rule.blocks).alias("blocked")
        )
        rule_match = rule_match.when(
            host_matches & col("path").startswith(rule.path), outcome
        )
    return _parse_urls(pages, "page_id").withColumns(
        {name: rule_match[name] for name in ("rule", "blocked")}
    )


def train_url_model(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> UrlModel:
    """Train a URL model on ``labelled(url, blocked)``, ignoring rows with a null label.

    Suffix statistics use all labelled URLs. The trees are fitted on a deterministic sample of at most
    ``max_rows`` distinct rows. A model trained with no labels blocks nothing.
    """
    train_df = checkpoint_to_shared_dir(
        labelled.select("url", "blocked").filter(isnotnull("blocked")).distinct()
    )
    n_total, n_blocked = train_df.agg(count("*"), count_if("blocked")).first()
    overall_rate = n_blocked / max(n_total, 1)
    smoothed_rate = (count_if("blocked") + SUFFIX_PRIOR_URLS * overall_rate) / (
        count("*") + SUFFIX_PRIOR_URLS
    )
    suffix_stats = checkpoint_to_shared_dir(
        _with_suffixes(_parse_urls(train_df, "blocked"))
        .unpivot("blocked", SUFFIX_COLUMNS, "kind", "suffix")
        .groupBy("kind", "suffix")
        .agg(count("*").alias("urls"), smoothed_rate.alias("block_rate"))
        .filter(col("urls") >= MIN_SUFFIX_URLS)
        .select(
            "kind",
            "suffix",
            (col("urls") / max(n_total, 1)).alias("share"),
            "block_rate",
        )
    )
    suffix_stats = broadcast_if_small(suffix_stats, row_bytes=64)
    examples = _with_features(
        _parse_urls(bounded_sample(train_df, max_rows), "blocked"),
        suffix_stats,
        overall_rate,
    )
    trees = fit_boosted_trees(
        FEATURES, *collect_training_arrays(examples, FEATURES, "blocked")
    )
    return UrlModel(trees, suffix_stats, overall_rate)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, block_probability)`` for each row of ``pages(page_id, url)``.

    The verdict, ``allow`` or ``block``, comes from the matching rule. If no rule matches, the URL is blocked
    when the model's probability exceeds ``threshold``. The host is parsed after the first ``://``, with ASCII
    letters lowercased. A null URL, or one without ``://``, has an empty host and path and falls back to the
    model. Rows are classified independently, so duplicates and null ids need no special handling. Long URLs
    are not truncated, other columns are ignored, and an empty input returns no rows.
    """
    is_blocked = coalesce("blocked", col("block_probability") > threshold)
    verdict = when(is_blocked, "block").otherwise("allow").alias("verdict")
    scored = model.score(match_rules(pages, rules))
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "block_probability"
    )


def _parse_urls(df: DataFrame, passthrough_col: str) -> DataFrame:
    url = sanitize_text("url")
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return df.select(
        passthrough_col, evaluate_once(url=url, host=lower_ascii(host), path=path)
    )


def _with_suffixes(urls: DataFrame) -> DataFrame:
    """Add hashes of the top-level domain, file extension and section (TLD plus first directory, e.g. ``org/en``)."""
    tld = substring_index("host", ".", -1)
    last_segment = lower(substring_index("path", "/", -1))
    extension = when(
        last_segment.contains("."), substring_index(last_segment, ".", -1)
    ).otherwise("")
    section = concat(tld, regexp_extract("path", "^(/[^/]*)/", 1))
    return urls.withColumns(
        dict(zip(SUFFIX_COLUMNS, map(xxhash64, (tld, extension, section)), strict=True))
    )


def _with_features(
    urls: DataFrame, suffix_stats: DataFrame, overall_block_rate: float
) -> DataFrame:
    urls = _with_suffixes(urls)
    for kind in SUFFIX_COLUMNS:
        defaults = {f"{kind}_share": 0.0, f"{kind}_block_rate": overall_block_rate}
        kind_stats = (
            suffix_stats.filter(col("kind") == kind).drop("kind").toDF(kind, *defaults)
        )
        urls = urls.join(kind_stats, kind, "left").fillna(defaults)
    url, query = col("url"), regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    return urls.withColumns(
        {
            "url_length": length(url),
            "host_length": length("host"),
            "host_depth": regexp_count("host", lit("[^.]+")),
            "path_length": length("path"),
            "path_depth": regexp_count("path", lit("[^/]+")),
            "digit_ratio": ratio_or_zero(
                count_matching_chars(url, "[0-9]"), length(url)
            ),
            "entropy": _entropy(url),
            "n_parameters": regexp_count(query, lit("[^&]+")),
        }
    )


def _entropy(text: Column) -> Column:
    """Return Shannon entropy in bits per character, rounded so summation order does not affect equality."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = ratio_or_zero(
            length(text) - length(replace(text, char)), length(text)
        )
        return acc - zeroifnull(probability * log2(probability))

    return F.round(
        aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term), 9
    )
