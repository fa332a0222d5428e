"""Standard notice texts and name variants for common licenses, keyed by SPDX identifier."""

_GNU_NOTICE = """
    is free software; you can redistribute it and/or modify it under the terms of the {name} as published by the Free
    Software Foundation; either version {version} of the License, or (at your option) any later version. This program is
    distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
"""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
    applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
    WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
    governing permissions and limitations under the License.
"""

_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""

_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""

_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

_MOZILLA_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE_GRANT = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
    use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
    purpose, commercial or non-commercial, and by any means.
"""

_LICENSE_TEXTS = {
    "Apache-2.0": [_APACHE_NOTICE, "Apache License, Version 2.0", "Apache License 2.0"],
    "MIT": [_MIT_GRANT, "the MIT License"],
    "BSD-2-Clause": [_BSD_GRANT, "BSD 2-Clause License"],
    "BSD-3-Clause": [_BSD_GRANT + _BSD_THIRD_CLAUSE, "BSD 3-Clause License"],
    "ISC": [_ISC_GRANT, "the ISC License"],
    "MPL-2.0": [
        _MOZILLA_NOTICE,
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
    ],
    "Unlicense": [_UNLICENSE_GRANT],
    "CC0-1.0": ["CC0 1.0"],
    **{
        spdx: [
            _GNU_NOTICE.format(name=name, version=version),
            f"{name}, version {version}",
            f"{name} v{version}",
        ]
        for spdx, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-{version}": [
            f"CC {terms} {version}",
            f"Creative Commons {name} {version}",
        ]
        for terms, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    },
}

TEMPLATES = {
    **{
        spdx: [*variants, f"SPDX-License-Identifier: {spdx}"]
        for spdx, variants in _LICENSE_TEXTS.items()
    },
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}
