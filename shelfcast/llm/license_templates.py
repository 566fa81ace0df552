"""Default text templates for the licence scan."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Licence text to match: word for word if `exact`, otherwise allowing edits and truncation."""

    label: str
    text: str
    exact: bool = False


# Names of licence families.
FAMILY_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License", exact=True),
    LicenseTemplate("apache", "Apache License", exact=True),
    LicenseTemplate("cc-by", "CC BY", exact=True),
    LicenseTemplate("mit", "MIT License", exact=True),
)

# Short names and statements that identify a specific licence, or the absence of one.
SHORT_STATEMENTS = (
    LicenseTemplate("all-rights-reserved", "All rights reserved", exact=True),
    LicenseTemplate("agpl", "GNU Affero General Public License", exact=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", exact=True),
    LicenseTemplate("gfdl", "GNU Free Documentation License", exact=True),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2", exact=True),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3", exact=True),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0", exact=True),
    LicenseTemplate("mpl", "Mozilla Public License", exact=True),
    LicenseTemplate("cc-by", "Creative Commons Attribution", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
    LicenseTemplate("cc-by-nd", "CC BY-ND", exact=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", exact=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True
    ),
    LicenseTemplate(
        "cc-by-nd", "Creative Commons Attribution-NoDerivatives", exact=True
    ),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    LicenseTemplate("cc0-1.0", "CC0 1.0 Universal", exact=True),
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {name} Public License as published by the Free Software Foundation, either version "
    "{version} of the License, or (at your option) any later version."
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Grant clauses and standard notices of common public licences.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate("gpl-2.0", _GNU_NOTICE.format(name="General", version="2")),
    LicenseTemplate("gpl-3.0", _GNU_NOTICE.format(name="General", version="3")),
    LicenseTemplate(
        "lgpl-2.1", _GNU_NOTICE.format(name="Lesser General", version="2.1")
    ),
    LicenseTemplate("lgpl-3.0", _GNU_NOTICE.format(name="Lesser General", version="3")),
    LicenseTemplate("agpl-3.0", _GNU_NOTICE.format(name="Affero General", version="3")),
    LicenseTemplate("bsd-2-clause", _BSD_CONDITIONS),
    LicenseTemplate(
        "bsd-3-clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by "
        "any means.",
    ),
)

DEFAULT_TEMPLATES = FAMILY_NAMES + SHORT_STATEMENTS + NOTICES
