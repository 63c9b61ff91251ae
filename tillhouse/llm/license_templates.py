"""Standard text of well-known licenses, keyed by SPDX identifier where one exists."""

# Short phrases used to refer to each license in prose.
_SHORT_NOTICES = {
    "All-Rights-Reserved": "All rights reserved",
    "MIT": "under the MIT License",
    "ISC": "under the ISC License",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "MPL-2.0": "Mozilla Public License 2.0",
    "GPL": "GNU General Public License",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL": "GNU Lesser General Public License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "CC0-1.0": "CC0 1.0 Universal Public Domain Dedication",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}

# Creative Commons license codes mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

# Standard permission grants and file headers for each license.
_LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names
        of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU_NOTICE.format("General", 2),
    "GPL-3.0": _GNU_NOTICE.format("General", 3),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", 3),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", 3),
}

_NO_SPDX_ID = ("All-Rights-Reserved", "GPL", "LGPL")

TEMPLATES = (
    *_SHORT_NOTICES.items(),
    *_LICENSE_TEXTS.items(),
    *(
        (name, f"SPDX-License-Identifier: {name}")
        for name in _SHORT_NOTICES
        if name not in _NO_SPDX_ID
    ),
    *(
        (f"CC-{code}-{version}", notice)
        for code, terms in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for notice in (
            f"Licensed under CC {code} {version}",
            f"Creative Commons {terms} {version}",
        )
    ),
)
