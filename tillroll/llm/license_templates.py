"""Text templates for detecting common licenses by name or by their published standard notice."""

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    text: str
    is_base: bool = False
    """If true, matches are always reported, even when they overlap a longer match for another license."""


BASE_PHRASES = (
    Template("mit", "MIT License", is_base=True),
    Template("apache", "Apache License", is_base=True),
    Template("gpl", "General Public License", is_base=True),
)

NAME_TEMPLATES = (
    Template("lgpl", "Lesser General Public License"),
    Template("agpl", "Affero General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("bsd", "BSD License"),
    Template("bsd", "BSD 2-Clause"),
    Template("bsd", "BSD 3-Clause"),
    Template("isc", "ISC License"),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "CC BY 3.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nc-sa", "CC BY-NC-SA"),
    Template("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    Template("cc-by-nc-nd", "CC BY-NC-ND"),
    Template("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    Template("all-rights-reserved", "All rights reserved"),
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of
    the GNU {} as published by the Free Software Foundation, either version 3 of the License, or (at your
    option) any later version."""

NOTICE_TEMPLATES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions:""",
    ),
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    Template("gpl", _GNU_NOTICE.format("General Public License")),
    Template("lgpl", _GNU_NOTICE.format("Lesser General Public License")),
    Template("agpl", _GNU_NOTICE.format("Affero General Public License")),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
        compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

TEMPLATES = (*BASE_PHRASES, *NAME_TEMPLATES, *NOTICE_TEMPLATES)
