"""Default phrases and templates for the license scan."""

# Phrase-to-label mapping. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Templates by label: the license name as used in notices and a distinctive sentence from its text.
TEMPLATES = {
    "agpl-3.0": ("GNU Affero General Public License version 3",),
    "apache-2.0": (
        "Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD Clause",
    ),
    "cc-by-4.0": ("Creative Commons Attribution 4.0 International License",),
    "cc-by-nc": (
        "Licensed under CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "cc-by-sa": ("Licensed under CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0-1.0": ("CC0 1.0 Universal",),
    "gpl-2.0": (
        "GNU General Public License version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "gpl-3.0": (
        "GNU General Public License version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "lgpl": ("GNU Lesser General Public License",),
    "mit": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
