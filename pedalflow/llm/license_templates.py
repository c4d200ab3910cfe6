"""Text templates for license detection, keyed by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text that identifies a license. Matching ignores case, punctuation and line breaks."""

    license: str
    text: str


# Phrases that identify each license in a notice.
NOTICES = {
    "AGPL-3.0": ("Affero General Public License, version 3", "under the AGPLv3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0 Universal", "under CC0 1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v. 2.0"),
    "GFDL-1.3": ("Free Documentation License, Version 1.3",),
    "GPL-2.0": (
        "GNU General Public License version 2",
        "GNU General Public License v2.0",
        "under the GPLv2",
    ),
    "GPL-3.0": (
        "GNU General Public License version 3",
        "GNU General Public License v3.0",
        "under the GPLv3",
    ),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("Lesser General Public License, version 3", "under the LGPLv3"),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": ("the MIT License", "under MIT License"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}
# Creative Commons license abbreviations mapped to their full names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License grant clauses.
_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public "
    "License as published by the Free Software Foundation, either version {version} of the License, or (at "
    "your option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
GRANTS = {
    "AGPL-3.0": _GNU_GRANT.format(name="Affero General", version="3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be "
        "used to endorse or promote products derived from this software without specific prior written "
        "permission."
    ),
    "GPL-2.0": _GNU_GRANT.format(name="General", version="2"),
    "GPL-3.0": _GNU_GRANT.format(name="General", version="3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies."
    ),
    "LGPL-2.1": _GNU_GRANT.format(name="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU_GRANT.format(name="Lesser General", version="3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions:"
    ),
}


def standard_templates() -> list[LicenseTemplate]:
    """Return templates for the notices, SPDX tags and grant clauses of common licenses."""
    notices = NOTICES | {
        f"CC-{short_name}-{version}": (
            f"CC {short_name} {version}",
            f"Creative Commons {full_name} {version}",
        )
        for short_name, full_name in CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    }
    return [
        *(
            LicenseTemplate(spdx_id, text)
            for spdx_id, texts in notices.items()
            for text in texts
        ),
        *(
            LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in notices
        ),
        *(LicenseTemplate(spdx_id, text) for spdx_id, text in GRANTS.items()),
    ]
