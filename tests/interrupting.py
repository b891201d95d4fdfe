from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tillroll.sources.files import HadoopFolder


@contextmanager
def stop_at_commit(number: int) -> Iterator[list[str]]:
    """Simulate a crash in the enclosed job just before commit ``number`` (zero-based).

    That commit's data files have already been written at that point. Yields a list that receives the location
    of the interrupted table, or stays empty if the job never reaches that commit.
    """
    create_text = HadoopFolder.create_text
    commit_counter = count()
    interrupted_locations = []

    def failing_create_text(folder: HadoopFolder, name: str, text: str) -> None:
        if next(commit_counter) == number:
            interrupted_locations.append(folder.location)
            raise OSError("stopped by the test")
        create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFolder, "create_text", failing_create_text)
        try:
            yield interrupted_locations
        except Exception as error:
            if "stopped by the test" not in str(error):
                raise
