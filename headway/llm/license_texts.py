"""Default phrases and notice templates for licence scanning."""

# Phrases that explicitly name a licence, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Standard one-line notices and opening sentences of public licences, keyed by label.
TEMPLATES = {
    "agpl": [
        "GNU Affero General Public License",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "bsd": [
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met.",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "Creative Commons Attribution-ShareAlike",
    ],
    "cc0": [
        "CC0 1.0 Universal Public Domain Dedication",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted.",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
    ],
    "mit": [
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction.',
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
}
