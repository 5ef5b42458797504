"""The wording of common licence notices, by SPDX identifier: short notices, file headers, conditions and titles."""

from __future__ import annotations

from collections import defaultdict

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
"""

_APACHE_TERMS = """
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
"""

_BSD_CONDITIONS = """
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
"""

_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

_MPL_1 = """
The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""

_ZLIB = """
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:
"""

_EPL = """
This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is
available at https://www.eclipse.org/legal/epl-2.0/
"""

# Name in full, short name, version and date of the text.
_GNU = {
    "GPL-1.0": ("GNU General Public License", "GPL", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "GPL", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "GPL", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "LGPL", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "LGPL", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "LGPL", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "AGPL", "3", "19 November 2007"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_VERBS = ("licensed", "released", "distributed")

_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
}


def _templates() -> dict[str, list[str]]:
    out: dict[str, list[str]] = defaultdict(list)
    names = dict(_NAMES)
    for license_, (full, short, version, date) in _GNU.items():
        kind = "library" if short == "LGPL" else "program"
        names[license_] = [f"GNU {short} v{version}"]
        start = f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the {full}"
        out[license_] += [
            f"{start} as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version.",
            f"{start} as published by the Free Software Foundation, version {version} of the License.",
            f"{start} version {version} as published by the Free Software Foundation.",
            f"This work is licensed under the {full}, version {version}.",
            # With "is", a mere mention of these long names stays unlike the notice.
            *(f"is {verb} under the {full} {v}{version}" for verb in _VERBS for v in ("version ", "v")),
            f"{full} Version {version}, {date}",
        ]
    for license_, known in names.items():
        out[license_] += [f"{verb} under the {name}." for name in known for verb in _VERBS]
    for short, full in _CREATIVE_COMMONS.items():
        for version, area in (("4.0", "International"), ("3.0", "Unported")):
            out[f"CC-{short}-{version}"] += [
                f"Licensed under CC {short} {version}.",
                f"This work is licensed under a Creative Commons {full} {version} {area} License.",
            ]
    out["MIT"] += ["This project is licensed under the terms of the MIT license.", _MIT]
    out["Apache-2.0"] += [_APACHE, _APACHE + _APACHE_TERMS, "Apache License Version 2.0, January 2004"]
    for disclaimer in ("", _BSD_DISCLAIMER):
        out["BSD-2-Clause"].append(_BSD + _BSD_CONDITIONS + disclaimer)
        out["BSD-3-Clause"].append(_BSD + _BSD_CONDITIONS + _BSD_ENDORSEMENT + disclaimer)
    out["BSD-3-Clause"].append(_BSD)
    out["MPL-2.0"] += ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", _MPL]
    out["MPL-1.1"].append(_MPL_1)
    out["CC0-1.0"] += ["Licensed under CC0 1.0.", "Dedicated to the public domain under CC0 1.0 Universal."]
    out["ISC"].append(_ISC)
    out["Zlib"].append(_ZLIB)
    out["EPL-2.0"].append(_EPL)
    out["Unlicense"].append("This is free and unencumbered software released into the public domain.")
    for license_, wordings in out.items():
        wordings.append(f"SPDX-License-Identifier: {license_}")
    out["Proprietary"] += ["All rights reserved.", "Copyright. All rights reserved."]
    return dict(out)


TEMPLATES = _templates()
