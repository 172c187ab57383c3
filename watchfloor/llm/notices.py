"""Reference notice texts for detecting public licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """A notice whose ``text`` may be rewrapped or edited, but whose ``name`` must match verbatim."""

    label: str
    name: str
    text: str


# Maps public license names to their labels.
LICENSE_LABELS_BY_NAME = {
    "Apache License": "apache",
    "BSD License": "bsd",
    "CC BY": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "CC BY-NC-ND": "cc-by-nc-nd",
    "CC BY-NC-SA": "cc-by-nc-sa",
    "CC BY-ND": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution": "cc-by",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
    "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Eclipse Public License": "epl",
    "GNU Affero General Public License": "agpl",
    "GNU Free Documentation License": "gfdl",
    "GNU General Public License": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "MIT License": "mit",
    "Mozilla Public License": "mpl",
}

_GRANT_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under {}",
)

# Standard notices, in the wording their licenses prescribe.
_GNU_NOTICE_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " {} as published by the Free Software Foundation, either version 3 of the License, or (at your"
    " option) any later version."
)
_STANDARD_NOTICES = (
    LicenseNotice("all-rights-reserved", "All rights reserved", "All rights reserved."),
    LicenseNotice(
        "apache",
        "Apache License",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
    ),
    LicenseNotice("cc0", "CC0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseNotice(
        "epl",
        "Eclipse Public License",
        "This program and the accompanying materials are made available under the terms of the"
        " Eclipse Public License 2.0 which is available at",
    ),
    LicenseNotice(
        "isc",
        "purpose with or without fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    LicenseNotice(
        "mit",
        "person obtaining a copy of this software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    LicenseNotice(
        "mpl",
        "Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenseNotice(
        "unlicense",
        "unencumbered software",
        "This is free and unencumbered software released into the public domain.",
    ),
)

NOTICES = (
    *_STANDARD_NOTICES,
    *(
        LicenseNotice(label, name, _GNU_NOTICE_TEMPLATE.format(name))
        for name, label in LICENSE_LABELS_BY_NAME.items()
        if "gpl" in label
    ),
    *(
        LicenseNotice(label, name, template.format(name))
        for name, label in LICENSE_LABELS_BY_NAME.items()
        for template in _GRANT_TEMPLATES
    ),
)
