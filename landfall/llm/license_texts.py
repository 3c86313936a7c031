"""Default templates for license detection, using the standard wording of common public licenses.

Templates are keyed by SPDX identifier. Each license has its short notices plus its standard header,
its title, or its full text if the license is short.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
_MIT_TERMS = """
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""
_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""


def _build_gnu_templates(name: str, version: str, release_date: str) -> tuple[str, ...]:
    return (
        f"This work is licensed under the GNU {name}, version {version}",
        f"GNU {name} Version {version}, {release_date}",
        f"""This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU {name} as published by the Free Software Foundation, either version {version} of
        the License, or (at your option) any later version.""",
    )


def _build_creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0",
        f"This work is licensed under a Creative Commons {name} 4.0 International License",
    )


_LICENSE_TEXTS = {
    "AGPL-3.0": _build_gnu_templates(
        "Affero General Public License", "3", "19 November 2007"
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        _APACHE_HEADER,
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License",
        _BSD_CLAUSES + _BSD_DISCLAIMER,
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    ),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "Dedicated to the public domain under CC0 1.0"),
    "GPL-2.0": _build_gnu_templates("General Public License", "2", "June 1991"),
    "GPL-3.0": _build_gnu_templates("General Public License", "3", "29 June 2007"),
    "ISC": ("Licensed under the ISC License", _ISC_GRANT),
    "LGPL-2.1": _build_gnu_templates(
        "Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _build_gnu_templates(
        "Lesser General Public License", "3", "29 June 2007"
    ),
    "MIT": (
        "Licensed under the MIT License",
        "Released under the MIT License",
        _MIT_GRANT,
        _MIT_GRANT + _MIT_TERMS,
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License Version 2.0",
        _MOZILLA_HEADER,
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}

TEMPLATES = {
    **{
        name: (f"SPDX-License-Identifier: {name}", *texts)
        for name, texts in _LICENSE_TEXTS.items()
    },
    ALL_RIGHTS_RESERVED: ("All rights reserved",),
}
