"""Full texts and common notices of the built-in licences."""

from collections.abc import Iterator
from importlib import resources

# Maps variant spellings and stems to their canonical form for licence matching.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
    " & ": " and ",
}
# Phrases are matched with whitespace removed, because they can wrap across lines.
EQUIVALENT_PHRASES = {"copyrightowner": "copyrightholder"}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# Full texts of short licences and standard headers of long ones, keyed by SPDX identifier.
FULL_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {title} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
# Names used in notices for licences other than GNU and the Creative Commons Attribution family.
_LICENSE_NAMES = {
    "MIT": ("MIT License", "MIT License (MIT)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "ISC": ("ISC License",),
    "0BSD": ("BSD Zero Clause License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "Unlicense": (),
}
_SUBJECTS = (
    "",
    *(
        f"This {work} is"
        for work in ("work", "software", "project", "code", "file", "content")
    ),
)
_VERBS = ("licensed", "released", "distributed", "available")
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _gnu_licenses() -> Iterator[tuple[str, str, str, str]]:
    for family, (title, versions) in _GNU_FAMILIES.items():
        for version in versions:
            yield f"{family}-{float(version)}", family, title, version


def _names() -> dict[str, tuple[str, ...]]:
    names = dict(_LICENSE_NAMES)
    for base_id, family, title, version in _gnu_licenses():
        aliases = (
            f"{title}, version {version}",
            f"{title} v{float(version)}",
            f"{family}v{version}",
            base_id,
        )
        names[f"{base_id}-only"] = aliases
        names[f"{base_id}-or-later"] = tuple(f"{name} or later" for name in aliases)
    for code in _CREATIVE_COMMONS_CODES:
        title = "Creative Commons " + "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in code.split("-")
        )
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            names[f"CC-{code}-{version}"] = (
                f"{title} {version}",
                f"{title} {version} {scope} License",
            )
    return names


def _long_texts() -> Iterator[tuple[str, str]]:
    """Yield the licences in ``long_licenses``, with and without the appendix on how to apply them.

    A GNU licence text does not say whether later versions are allowed, so it maps to both identifiers, as in SPDX.
    """
    for file in resources.files(__package__).joinpath("long_licenses").iterdir():
        base_id, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        for suffix in (
            ("-only", "-or-later")
            if base_id.startswith((*_GNU_FAMILIES, "GFDL"))
            else ("",)
        ):
            yield from (
                (base_id + suffix, variant) for variant in {text, terms + end_marker}
            )


def standard_texts() -> Iterator[tuple[str, str]]:
    """Yield an (identifier, text) pair for every built-in licence text and notice."""
    yield "LicenseRef-all-rights-reserved", "All rights reserved."
    yield from _long_texts()
    for identifier, text in FULL_TEXTS.items():
        for title in (
            "",
            *_LICENSE_NAMES[identifier],
            *(f"The {name}" for name in _LICENSE_NAMES[identifier]),
        ):
            yield identifier, f"{title}\n{text}"
    for base_id, _, title, version in _gnu_licenses():
        for work in ("program", "library"):
            yield f"{base_id}-or-later", _GNU_GRANT.format(
                work=work, title=title, version=version
            )
    for identifier, names in _names().items():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for name in (identifier, *names):
            articles = ("", "the", "a") if name.startswith("Creative") else ("", "the")
            for prefix in (
                f"{subject} {verb} under" for subject in _SUBJECTS for verb in _VERBS
            ):
                yield from (
                    (identifier, f"{prefix} {article} {name}.") for article in articles
                )
