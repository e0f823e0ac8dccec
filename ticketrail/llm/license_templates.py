"""Text templates for detecting common licences, keyed by SPDX identifier.

Each licence has its standard file notices, plus the title or distinctive terms of its full text.
The templates are quoted from the licences themselves.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT_CONDITION = """The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version."""

# SPDX identifier, name, version and date.
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_notices(name: str) -> list[str]:
    return [
        name,
        f"Licensed under the {name}",
        f"Released under the {name}",
        f"This work is licensed under the {name}",
    ]


def _build_gnu_templates(name: str, version: str, date: str) -> list[str]:
    title = f"{name} Version {version}"
    return [
        _GNU_NOTICE.format(name=name, version=version),
        f"{title}, {date}",
        *_build_notices(title),
    ]


def _build_creative_commons_templates(code: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {code} 4.0",
        *_build_notices(f"Creative Commons {name} 4.0 International License"),
    ]


_LICENSE_TEXTS = {
    "MIT": [_MIT, f"{_MIT} {_MIT_CONDITION}", *_build_notices("MIT License")],
    "ISC": [_ISC, *_build_notices("ISC License")],
    "BSD-2-Clause": [_BSD, *_build_notices("BSD 2-Clause License")],
    "BSD-3-Clause": [
        f"{_BSD} {_BSD_THIRD_CLAUSE}",
        *_build_notices("BSD 3-Clause License"),
    ],
    "Apache-2.0": [
        _APACHE,
        "Apache License Version 2.0, January 2004",
        *_build_notices("Apache License, Version 2.0"),
    ],
    "MPL-2.0": [_MOZILLA, *_build_notices("Mozilla Public License Version 2.0")],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "Dedicated to the public domain under CC0 1.0"],
    **{spdx: _build_gnu_templates(*edition) for spdx, *edition in _GNU},
    **{
        f"CC-{code}-4.0": _build_creative_commons_templates(code, name)
        for code, name in _CREATIVE_COMMONS.items()
    },
}

TEMPLATES = {
    **{
        spdx: [*texts, f"SPDX-License-Identifier: {spdx}"]
        for spdx, texts in _LICENSE_TEXTS.items()
    },
    ALL_RIGHTS_RESERVED: [
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ],
}
