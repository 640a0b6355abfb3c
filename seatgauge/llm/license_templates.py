"""Text templates for detecting common licences, keyed by SPDX identifier."""

from __future__ import annotations

import re
from importlib import resources

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# Licence terms are present but do not match any known licence.
UNKNOWN = "LicenseRef-Unknown"

# Creative Commons licence types, the edition name of each version, and the full name of each condition.
CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_EDITIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
CC_CONDITIONS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}


def _creative_commons_title(kind: str, version: str) -> str:
    conditions = (
        CC_CONDITIONS if version == "4.0" else CC_CONDITIONS | {"ND": "NoDerivs"}
    )
    return f"Creative Commons {'-'.join(map(conditions.get, kind.split('-')))} {version} {CC_EDITIONS[version]} License"


# Common names for each licence.
NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "BSD-4-Clause": ("BSD 4-Clause License", "Original BSD License"),
    "Apache-1.0": ("Apache License, Version 1.0",),
    "Apache-1.1": (
        "Apache License, Version 1.1",
        "Apache Software License, Version 1.1",
    ),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "EPL-1.0": ("Eclipse Public License, Version 1.0",),
    "EPL-2.0": ("Eclipse Public License, Version 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "LGPL-2.0": (
        "GNU Library General Public License, version 2",
        "GNU Lesser General Public License, version 2",
    ),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0 1.0", "Creative Commons CC0 1.0 Universal"),
    **{
        f"CC-{kind}-{version}": (
            f"CC {kind} {version}",
            _creative_commons_title(kind, version),
        )
        for kind in CC_KINDS
        for version in CC_EDITIONS
    },
}
# Regex replacements that generate the variants of ', Version ' in a licence name.
VERSION_SEPARATORS = (r"\g<0>", " v", " ")
PHRASINGS = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "This work is licensed under the {}",
    "Released under the {}",
)

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {}
as published by the Free Software Foundation, either {} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_ADVERTISING_CLAUSE = """3. All advertising materials mentioning features or use of this software must display the
following acknowledgement: This product includes software developed by the copyright holder."""

# The published text of each short licence, and the standard header of each long one.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "BSD-2-Clause": _BSD_TEXT.format(""),
    "BSD-3-Clause": _BSD_TEXT.format(_BSD_THIRD_CLAUSE),
    "BSD-4-Clause": _BSD_TEXT.format(
        _BSD_ADVERTISING_CLAUSE + _BSD_THIRD_CLAUSE.replace("3.", " 4.")
    ),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    **{
        spdx_id: _GNU_HEADER.format(*titles[0].split(", "))
        for spdx_id, titles in NAMES.items()
        if "GPL" in spdx_id
    },
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    RIGHTS_RESERVED: "All rights reserved.",
}

# The full published texts of the long licences. Earlier versions are included so they are not mistaken for later ones.
FULL_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in sorted(
        (resources.files(__package__) / "license_texts").iterdir(),
        key=lambda file: file.name,
    )
}

_AFFERO_CLAUSE = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other
provision of this License, if you modify the Program, your modified version must prominently offer all users interacting
with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the
Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge,
through some standard or customary means of facilitating copying of software."""

# Not the published AGPL text: this is the GPL text with the Affero name and network clause, to distinguish the two.
_AFFERO_TEXT = (
    re.sub(r"(?i)GNU\s+General", "GNU Affero General", FULL_TEXTS["GPL-3.0"])
    + _AFFERO_CLAUSE
)

_TITLES = {
    re.sub("(?i), version ", separator, title): spdx_id
    for spdx_id, titles in NAMES.items()
    for title in titles
    for separator in VERSION_SEPARATORS
}

TEMPLATES = (
    *(
        (spdx_id, phrasing.format(title))
        for title, spdx_id in _TITLES.items()
        for phrasing in PHRASINGS
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in NAMES),
    (UNKNOWN, "SPDX-License-Identifier:"),
    *TEXTS.items(),
    *FULL_TEXTS.items(),
    # Version 3 of the Lesser GPL only adds permissions to the GPL, so the two often share a file.
    ("LGPL-3.0", FULL_TEXTS["LGPL-3.0"] + FULL_TEXTS["GPL-3.0"]),
    ("AGPL-3.0", _AFFERO_TEXT),
)
