"""The built-in catalogue: short licences in full, digests of long ones, headers and notices."""

from itertools import product

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

# SPDX id -> (category, aliases used in notices and titles, licence texts).
_NAMED_LICENSES = {
    "MIT": ("permissive", [], [_MIT]),
    "ISC": ("permissive", [], [_ISC.format(condition=_ISC_CONDITION)]),
    "0BSD": ("permissive", ["BSD Zero Clause"], [_ISC.format(condition="")]),
    "BSD-2-Clause": ("permissive", ["Simplified BSD"], [_BSD.format(third_clause="")]),
    "BSD-3-Clause": (
        "permissive",
        ["New BSD"],
        [_BSD.format(third_clause=_BSD_THIRD_CLAUSE)],
    ),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0"], [_APACHE_HEADER]),
    "MPL-2.0": ("copyleft", ["Mozilla Public License, Version 2.0"], [_MOZILLA_HEADER]),
    "Unlicense": ("public_domain", [], []),
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal"], []),
}

_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}

_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}

# Full-text digests of long licences, keyed by category and SPDX id. Each is the ``digest`` that
# ``scan_licenses`` computes for the copy Debian ships in /usr/share/common-licenses.
WHOLE_TEXT_DIGESTS = {
    "public_domain": {
        "CC0-1.0": "3f9ef3dc2b126f1deab15deef5653df09f5d6642121f23795e9dc8903cb9c57c",
    },
    "permissive": {
        "Apache-2.0": "45932509c4efb0a0d123e788b6190fb88cd4f828cd0f04d11e70243e8ada3166",
    },
    "copyleft": {
        "Artistic-1.0-Perl": "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
        "GFDL-1.2": "1a6fc6bb3844d52e7795e3bf7202a687bed12d3051aa7f33e91b09b8bb1faa9b",
        "GFDL-1.3": "3c393542a1ac584f2ba32d9bf432ca444d99cf710c07da0b12517928b79389e2",
        "GPL-1.0": "ab13ba9b353be9e8ed6ea71c3bd55a202f6699ed5e634a001594068c10db7895",
        "GPL-2.0": "0afa81124092908564ed189638116d64f259f000d3623b0b480bfc89ba86b528",
        "GPL-3.0": "855be35f6fc69200c88726c912f617822f07597086bf8d5d478b13bfcdfcf54a",
        "LGPL-2.0": "42ae11ad86646e76f294e876ee1ffe06d316315706d154b1e08f8c66efcf3c52",
        "LGPL-2.1": "41f4d7e27dd539fb6da42aff257851bdcd1bc0949a542df96892e4f240cc79e0",
        "LGPL-3.0": "c5827aee274a62149a79a22556f6bc4ef548bb510b8012aa1af0367cf43ab513",
        "MPL-1.1": "7cfbad552491e27debb848031fefe69e8aa203833387cab12363e660d76971d6",
        "MPL-2.0": "612f3d54bc6165dc8e36cefabd668f5af0b1f3e4c8de2fb8c81b9b07bb96aaa4",
    },
}

# One-line notice templates are the Cartesian product of these parts.
_NOTICE_PARTS = (
    ("", "This work is ", "This project is ", "This software is ", "Text is "),
    ("licensed", "released", "distributed", "available"),
    (" under ", " under a ", " under the ", " under the terms of the "),
    ("{name}", "{name} license"),
)
NOTICE_FORMS = [
    "SPDX-License-Identifier: {name}",
    *map("".join, product(*_NOTICE_PARTS)),
]

# Templates for the optional title above a licence text.
TITLE_FORMS = [
    "",
    "{name} License",
    "The {name} License",
    "The {name} License ({name})",
]


def build_license_catalogue() -> list[dict]:
    """Return the ``license``, ``category``, ``names`` and ``wordings`` of each built-in licence."""
    entries = dict(_NAMED_LICENSES)
    for short_name, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            names = [f"{name} {version}", f"GNU {short_name} {version}"]
            header = _GNU_HEADER.format(name=name, version=version)
            entries[f"{short_name}-{version}"] = ("copyleft", names, [header])
    for (terms, (category, name)), version in product(
        _CREATIVE_COMMONS.items(), ["3.0", "4.0"]
    ):
        names = [
            f"Creative Commons {name} {version} {suffix}"
            for suffix in ("", "International")
        ]
        entries[f"CC-{terms}-{version}"] = (category, names, [])
    entries[RIGHTS_RESERVED] = ("proprietary", [], ["All rights reserved."])
    return [
        {
            "license": spdx,
            "category": category,
            "names": [spdx, *names],
            "wordings": wordings,
        }
        for spdx, (category, names, wordings) in entries.items()
    ]
