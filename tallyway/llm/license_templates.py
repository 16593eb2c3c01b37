"""Templates for common licences, keyed by SPDX identifier: notices, titles, short texts and distinctive paragraphs."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,"
    " this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the"
    " above copyright notice, this list of conditions and the following disclaimer in the documentation and/or"
    " other materials provided with the distribution."
)
_BSD_NO_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied'
    " warranties, including, but not limited to, the implied warranties of merchantability and fitness for a"
    " particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any"
    " direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to,"
    " procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however"
    " caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence"
    " or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such"
    " damage."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    ' documentation files (the "Software"), to deal in the Software without restriction, including without'
    " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
    " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
    " conditions: The above copyright notice and this permission notice shall be included in all copies or"
    ' substantial portions of the Software. The software is provided "as is", without warranty of any kind, express'
    " or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose"
    " and noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or"
    " other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection"
    " with the software or the use or other dealings in the software."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies. The"
    ' software is provided "as is" and the author disclaims all warranties with regard to this software including'
    " all implied warranties of merchantability and fitness. In no event shall the author be liable for any"
    " special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use,"
    " data or profits, whether in an action of contract, negligence or other tortious action, arising out of or in"
    " connection with the use or performance of this software."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
    " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless"
    " required by applicable law or agreed to in writing, software distributed under the License is distributed on"
    ' an "as is" basis, without warranties or conditions of any kind, either express or implied. See the License'
    " for the specific language governing permissions and limitations under the License."
)
_MOZILLA = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
    " not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)
_CC0_WAIVER = (
    "To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby overtly,"
    " fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's"
    " Copyright and Related Rights and associated claims and causes of action, whether now known or unknown"
    " (including existing as well as future claims and causes of action), in the Work (i) in all territories"
    " worldwide, (ii) for the maximum duration provided by applicable law or treaty (including future time"
    " extensions), (iii) in any current or future medium and for any number of copies, and (iv) for any purpose"
    ' whatsoever, including without limitation commercial, advertising or promotional purposes (the "Waiver").'
    " Affirmer makes the Waiver for the benefit of each member of the public at large and to the detriment of"
    " Affirmer's heirs and successors, fully intending that such Waiver shall not be subject to revocation,"
    " rescission, cancellation, termination, or any other legal or equitable action to disrupt the quiet enjoyment of"
    " the Work by the public as contemplated by Affirmer's express Statement of Purpose."
)


def _build_gnu_notices(name: str, version: str, date: str) -> list[str]:
    return [
        f"Licensed under the GNU {name} Public License, version {version}.",
        f"GNU {name} Public License, Version {version}, {date}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
        f" Public License as published by the Free Software Foundation, either version {version} of the License, or"
        " (at your option) any later version.",
    ]


def _build_creative_commons_notices(code: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"Creative Commons {name} 4.0 International Public License. By exercising the Licensed Rights (defined"
        f" below), You accept and agree to be bound by the terms and conditions of this Creative Commons {name} 4.0"
        ' International Public License ("Public License"). To the extent this Public License may be interpreted as a'
        " contract, You are granted the Licensed Rights in consideration of Your acceptance of these terms and"
        " conditions, and the Licensor grants You such rights in consideration of benefits the Licensor receives from"
        " making the Licensed Material available under these terms and conditions.",
    ]


_NOTICES_BY_LICENSE = {
    "AGPL-3.0": _build_gnu_notices("Affero General", "3", "19 November 2007"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
        _APACHE,
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ],
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal.", _CC0_WAIVER],
    "GPL-2.0": _build_gnu_notices("General", "2", "June 1991"),
    "GPL-3.0": _build_gnu_notices("General", "3", "29 June 2007"),
    "ISC": ["Licensed under the ISC License.", _ISC],
    "LGPL-2.1": _build_gnu_notices("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": _build_gnu_notices("Lesser General", "3", "29 June 2007"),
    "MIT": ["Licensed under the MIT License.", "Released under the MIT License.", _MIT],
    "MPL-2.0": ["Mozilla Public License Version 2.0", _MOZILLA],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

TEMPLATES = {
    **{
        spdx_id: [f"SPDX-License-Identifier: {spdx_id}", *notices]
        for spdx_id, notices in _NOTICES_BY_LICENSE.items()
    },
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}
