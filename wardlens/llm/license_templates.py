"""Full texts, standard notices and names of common licences, keyed by SPDX identifier.

Long texts are stored in ``license_texts``, verbatim as published by the licence stewards.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class Template(NamedTuple):
    """A licence text variant. A match requires all ``deciding`` phrases, which distinguish it from similar licences."""

    license: str
    wording: str
    deciding: tuple[str, ...] = ()


# Clauses of the short permissive licences.
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so"
)
_MIT_CONDITION = (
    "subject to the following conditions: The above copyright notice and this permission notice shall be included in "
    "all copies or substantial portions of the Software."
)
_MIT_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by"
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
    "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING "
    "IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted"
)
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE."
)

_INCLUDED = ("shall be included in",)
_ENDORSE = ("endorse or promote",)
_ADVERTISE = ("All advertising materials",)
_BINARY_FORM_PHRASES = ("in binary form must",)

_SHORT_TEXTS = [
    Template("MIT", f"{_MIT_GRANT}, {_MIT_CONDITION} {_MIT_DISCLAIMER}", _INCLUDED),
    Template(
        "MIT",
        _MIT_GRANT.partition(", including")[0],
        ("the Software without restriction",),
    ),
    Template("MIT-0", f"{_MIT_GRANT}. {_MIT_DISCLAIMER}", ("do so. THE SOFTWARE IS",)),
    Template("BSD-2-Clause", f"{_BSD_GRANT} {_BSD_DISCLAIMER}", _BINARY_FORM_PHRASES),
    Template(
        "BSD-3-Clause",
        f"{_BSD_GRANT} 3. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
        _BINARY_FORM_PHRASES + _ENDORSE,
    ),
    Template(
        "BSD-4-Clause",
        f"{_BSD_GRANT} 3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
        _BINARY_FORM_PHRASES + _ADVERTISE + _ENDORSE,
    ),
    Template(
        "ISC",
        f"{_ISC_GRANT}, {_ISC_CONDITION} {_ISC_DISCLAIMER}",
        ("with or without fee", "appear in all"),
    ),
    Template(
        "ISC",
        f"{_ISC_GRANT}, {_ISC_CONDITION}",
        ("with or without fee", "permission notice appear"),
    ),
    Template(
        "0BSD", f"{_ISC_GRANT}. {_ISC_DISCLAIMER}", ("hereby granted. THE SOFTWARE",)
    ),
    Template(
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software "
        "must not be misrepresented; you must not claim that you wrote the original software. If you use this software "
        "in a product, an acknowledgment in the product documentation would be appreciated but is not required. "
        "2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the "
        "original software. 3. This notice may not be removed or altered from any source distribution.",
    ),
    Template(
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
        "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to "
        "permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ),
]

# Standard source file headers recommended by the licences.
_HEADERS = [
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
        ("Apache License, Version 2.0",),
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        ("Mozilla Public License, v. 2.0",),
    ),
]
_GNU_HEADER = (
    "is free software; you can redistribute it and/or modify it under the terms of the {title} as published by the "
    "Free Software Foundation; either version {version} of the License, or (at your option) any later version. This "
    "program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for more details."
)

# Maps each licence in ``license_texts`` to a phrase that distinguishes it from similar licences.
_LONG_TEXTS = {
    "Apache-2.0": "Apache License, Version 2.0",
    "Artistic-1.0-Perl": "C subroutines (or comparably compiled subroutines",
    "CC0-1.0": "associating CC0 with a Work",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3",
    "GPL-1.0": "This License Agreement applies to any program",
    "GPL-2.0": "This License applies to any program",
    "GPL-3.0": "refers to version 3 of the GNU General Public License",
    "LGPL-2.0": "terms of this Library General Public License",
    "LGPL-2.1": "terms of this Lesser General Public License",
    "LGPL-3.0": "refers to version 3 of the GNU Lesser General Public License",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Foundation is the license steward",
}
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_LICENSE_NAMES = {
    "MIT": [
        "under the MIT License",
        "The MIT License (MIT)",
        "terms of the MIT License",
    ],
    "ISC": ["under the ISC License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "Mozilla Public License 2.0",
    ],
    "EPL-1.0": [
        "Eclipse Public License 1.0",
        "Eclipse Public License v. 1.0",
        "Eclipse Public License v1.0",
    ],
    "EPL-2.0": [
        "Eclipse Public License 2.0",
        "Eclipse Public License v. 2.0",
        "Eclipse Public License v2.0",
    ],
    "Artistic-2.0": ["Artistic License 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"],
    ALL_RIGHTS_RESERVED: ["All rights reserved"],
}

_GNU_LICENSES = [
    ("GPL", "GNU General Public License", ["1.0", "2.0", "3.0"]),
    ("LGPL", "GNU Library General Public License", ["2.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.0", "2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("GFDL", "GNU Free Documentation License", ["1.1", "1.2", "1.3"]),
]

_CREATIVE_COMMONS_LICENSES = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]


def common_templates() -> list[Template]:
    """Return templates for full licence texts, notices and names. Names must match word for word."""
    templates = [
        *_SHORT_TEXTS,
        *_HEADERS,
        *_long_text_templates(),
        *_gnu_notice_templates(),
        *_creative_commons_templates(),
    ]
    templates += [
        _name_template(license_id, name)
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
    ]
    spdx_ids = sorted(
        {template.license for template in templates} - {ALL_RIGHTS_RESERVED}
    )
    return templates + [
        _name_template(license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in spdx_ids
    ]


def load_license_text(license_id: str) -> str:
    """Read a full licence text from the bundled ``license_texts`` directory."""
    return (files("wardlens.llm") / "license_texts" / f"{license_id}.txt").read_text(
        encoding="utf-8"
    )


def _name_template(license_id: str, name: str) -> Template:
    return Template(license_id, name, (name,))


def _long_text_templates() -> Iterator[Template]:
    """Yield each long text, plus a variant without its "how to apply" appendix, which copies often omit."""
    templates = [
        Template(license_id, load_license_text(license_id), (phrase,))
        for license_id, phrase in _LONG_TEXTS.items()
    ]
    # Derive AGPL-3.0 from GPL-3.0: they differ only in name, preamble and section 13.
    gpl_name = "GNU General Public License"
    agpl_text, agpl_phrase = (
        " ".join(text.split()).replace(gpl_name, gpl_name.replace("GNU", "GNU Affero"))
        for text in (load_license_text("GPL-3.0"), _LONG_TEXTS["GPL-3.0"])
    )
    for template in [*templates, Template("AGPL-3.0", agpl_text, (agpl_phrase,))]:
        yield template
        if _END_OF_TERMS in template.wording:
            yield template._replace(
                wording=template.wording.partition(_END_OF_TERMS)[0]
            )


def _gnu_notice_templates() -> Iterator[Template]:
    for code, title, versions in _GNU_LICENSES:
        for full_version in versions:
            license_id, version = f"{code}-{full_version}", full_version.removesuffix(
                ".0"
            )
            fsf_phrase = f"{title} as published by the Free Software Foundation"
            if code != "GFDL":
                required_phrases = f"of the {title} as", f"version {version} of the"
                yield Template(
                    license_id,
                    _GNU_HEADER.format(title=title, version=version),
                    required_phrases,
                )
            names = [
                f"{fsf_phrase}, either version {version}",
                f"{fsf_phrase}, version {version}",
            ]
            names += [
                f"{title}, version {version}",
                f"{title} v{version}",
                f"version {version} of the {title}",
            ]
            names += [f"GNU {code} version {version}", f"under the {code}v{version}"]
            yield from (_name_template(license_id, name) for name in names)


def _creative_commons_templates() -> Iterator[Template]:
    for code, title in _CREATIVE_COMMONS_LICENSES:
        for version in ("2.0", "2.5", "3.0", "4.0"):
            version_title = (
                title
                if version == "4.0"
                else title.replace("NoDerivatives", "NoDerivs")
            )
            names = [
                f"CC {code} {version}",
                f"Creative Commons {version_title} {version}",
            ]
            names += [f"creativecommons.org/licenses/{code}/{version}"]
            yield from (_name_template(f"CC-{code}-{version}", name) for name in names)
