"""Default text templates for license detection, labelled by SPDX identifier."""

from __future__ import annotations

# License names as they appear in one-line notices, after "licensed under", "released under", etc.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License", "the terms of the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# Creative Commons licenses and the full names of their conditions.
_CC_LICENSES = ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]
_CC_VERSIONS = ["3.0", "4.0"]
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# Standard texts for short licenses and standard file headers for long ones.
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version. This program is distributed in the
hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more
details."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE_TEXT = """This is free and unencumbered software released into the public domain. Anyone
is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""


def _cc_notices() -> list[tuple[str, str]]:
    notices = []
    for code in _CC_LICENSES:
        full_name = "-".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
        for version in _CC_VERSIONS:
            for name in (f"under CC {code}", f"Creative Commons {full_name}"):
                notices.append((f"CC-{code}-{version}", f"{name} {version}"))
    return notices


def _spdx_tags() -> list[tuple[str, str]]:
    """Return templates for the one-line SPDX tags that source files use instead of a header."""
    spdx_ids = sorted({*_LICENSE_NAMES, *dict(_cc_notices()), "Unlicense"})
    return [(spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in spdx_ids]


TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (spdx_id, f"under {name}")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *_cc_notices(),
    *_spdx_tags(),
    ("AGPL-3.0", _GNU_HEADER.format(kind="Affero General", version="3")),
    ("Apache-2.0", _APACHE_HEADER),
    ("BSD-2-Clause", _BSD_TEXT.format(third_clause="")),
    ("BSD-3-Clause", _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE)),
    ("GPL-2.0", _GNU_HEADER.format(kind="General", version="2")),
    ("GPL-3.0", _GNU_HEADER.format(kind="General", version="3")),
    ("ISC", _ISC_TEXT),
    ("LGPL-2.1", _GNU_HEADER.format(kind="Lesser General", version="2.1")),
    ("LGPL-3.0", _GNU_HEADER.format(kind="Lesser General", version="3")),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", _MIT_TEXT),
    ("MPL-2.0", _MOZILLA_HEADER),
    ("Unlicense", _UNLICENSE_TEXT),
)
