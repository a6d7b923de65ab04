"""Default labelled training data for the licence classifier."""

UNKNOWN = "unknown"

# Names and SPDX identifiers of public licences, by family.
NAMES = {
    "agpl": ["GNU Affero General Public License", "AGPL-3.0", "GNU AGPL", "AGPLv3"],
    "apache": [
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache-2.0",
    ],
    "bsd": [
        "BSD License",
        "BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "3-clause BSD",
    ],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY 2.0",
        "CC BY license",
        "Creative Commons Attribution",
    ],
    "cc-by-nc": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-nd": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-sa": [
        "CC BY-SA",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ],
    "gpl": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPL-3.0",
        "GPLv2",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ],
    "mit": [
        "MIT License",
        "MIT licensed",
        "License: MIT",
        "SPDX-License-Identifier: MIT",
        "Expat License",
    ],
    "mpl": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "public-domain": ["CC0 1.0", "Public Domain Dedication", "The Unlicense"],
}

# Format strings for declaring a licence by name.
PHRASES = [
    "{}",
    "Licensed under {}.",
    "This work is licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}; see the file for details.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by the {}.",
]

# Excerpts from licence texts and standard notices, by family.
NOTICES = {
    "agpl": [
        "You should have received a copy of the GNU Affero General Public License along with this program."
    ],
    "apache": [
        "You may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS',
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation"
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "This work is in the public domain.",
    ],
}

# Sentences that use licence vocabulary without declaring a licence.
HARD_NEGATIVES = [
    "She renewed her driving license last year.",
    "The restaurant is licensed to sell wine under the terms of its lease.",
    "He studied at MIT and was released from the team.",
    "Wir fahren mit dem Zug und mit der Bahn.",
    "The Apache helicopter landed; Apache Spark version 2.0 was released.",
    "The museum is open to the general public, free of charge.",
    "A gnu is a large antelope, and the lesser kudu is a smaller one.",
    "All seats are reserved, and all citizens have equal rights.",
    "Permission was granted to build on the commons.",
    "Send a copy by mail and cc the creative team.",
    "Mozilla has published a new version of its software for BSD systems.",
    "The domain name is registered to a public library.",
    "See the file for details of the source code.",
    "This work is available unless otherwise noted.",
    "Licensed under the terms that the parties agreed on.",
    "Released under the supervision of the court.",
]
