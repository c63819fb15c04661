"""Signatures of licenses, in lower case: names and ids, short names, and sentences of their texts.

A blank, hyphen, slash, comma, quote or bracket in a signature stands for any run of them, and
"license" also for "licence".
"""

# Names, SPDX ids and abbreviations that mean the license wherever they stand.
NAMES = {
    "agpl": ["gnu affero general public license", "affero general public license", "gnu agpl", "agpl",
             "agplv3", "agplv3+", "agpl-1.0-only", "agpl-1.0-or-later", "agpl-3.0", "agpl-3.0-only",
             "agpl-3.0-or-later"],
    "lgpl": ["gnu lesser general public license", "lesser general public license",
             "gnu library general public license", "library general public license", "lesser gpl",
             "gnu lgpl", "lgpl", "lgplv2", "lgplv2+", "lgplv2.1", "lgplv2.1+", "lgplv3", "lgplv3+",
             "lgpl-2.0-only", "lgpl-2.0-or-later", "lgpl-2.1", "lgpl-2.1-only", "lgpl-2.1-or-later",
             "lgpl-3.0", "lgpl-3.0-only", "lgpl-3.0-or-later"],
    "gfdl": ["gnu free documentation license", "free documentation license", "gnu fdl", "gfdl",
             "gfdl-1.1-or-later", "gfdl-1.2-only", "gfdl-1.2-or-later", "gfdl-1.3-only",
             "gfdl-1.3-or-later"],
    "gpl": ["gnu general public license", "general public license", "gnu public license", "gnu gpl",
            "gpl", "gplv1", "gplv2", "gplv2+", "gplv3", "gplv3+", "gpl2", "gpl3", "gpl-1.0-or-later",
            "gpl-2.0", "gpl-2.0-only", "gpl-2.0-or-later", "gpl-3.0", "gpl-3.0-only",
            "gpl-3.0-or-later"],
    "apache": ["apache license", "apache software license", "apache public license", "apache licensed",
               "apache-1.0", "apache-1.1", "apache-2.0", "apache 2", "apache v2", "asl 2.0"],
    "mit": ["mit license", "mit/x11 license", "x11 license", "expat license", "mit licensed",
            "mit style license", "mit-0", "mit no attribution"],
    "bsd": ["bsd license", "new bsd license", "modified bsd license", "simplified bsd license",
            "revised bsd license", "original bsd license", "freebsd license", "bsd style license",
            "bsd licensed", "0-clause bsd", "2-clause bsd", "3-clause bsd", "4-clause bsd",
            "zero-clause bsd", "two-clause bsd", "three-clause bsd", "four-clause bsd", "0bsd",
            "bsd-0-clause", "bsd-1-clause", "bsd-2-clause", "bsd-3-clause", "bsd-4-clause",
            "bsd-2-clause-patent", "bsd-3-clause-clear"],
    "isc": ["isc license", "isc licensed", "internet systems consortium license"],
    "mpl": ["mozilla public license", "mpl-1.0", "mpl-1.1", "mpl-2.0", "mplv2", "mplv2.0",
            "mpl-2.0-no-copyleft-exception"],
    "epl": ["eclipse public license", "epl-1.0", "epl-2.0", "eplv2"],
    "edl": ["eclipse distribution license"],
    "cpl": ["common public license", "cpl-1.0"],
    "ipl": ["ibm public license", "ipl-1.0"],
    "cddl": ["common development and distribution license", "cddl", "cddl-1.0", "cddl-1.1"],
    "eupl": ["european union public license", "eupl", "eupl-1.1", "eupl-1.2"],
    "cecill": ["cecill", "cecill-2.0", "cecill-2.1", "cecill-b", "cecill-c"],
    "artistic": ["artistic license", "perl artistic license", "artistic-1.0", "artistic-1.0-perl",
                 "artistic-2.0"],
    "boost": ["boost software license", "boost license", "bsl-1.0"],
    "busl": ["business source license", "busl-1.1"],
    "sspl": ["server side public license", "sspl", "sspl-1.0"],
    "elastic": ["elastic license", "elastic-2.0"],
    "zlib": ["zlib license", "zlib/libpng license", "libpng license", "zlib licensed",
             "zlib-acknowledgement", "libpng-2.0"],
    "unlicense": ["the unlicense", "unlicense license", "unlicense.org"],
    "wtfpl": ["wtfpl", "do what the fuck you want to public license"],
    "python": ["python software foundation license", "psf license", "python license", "psf-2.0",
               "python-2.0", "python-2.0.1"],
    "php": ["php license", "php-3.0", "php-3.01"],
    "ruby": ["ruby license"],
    "openssl": ["openssl license", "ssleay license"],
    "postgresql": ["postgresql license"],
    "ncsa": ["university of illinois/ncsa open source license", "ncsa open source license"],
    "ofl": ["sil open font license", "open font license", "ofl-1.0", "ofl-1.1", "ofl-1.1-rfn"],
    "ms-pl": ["microsoft public license", "ms-pl"],
    "ms-rl": ["microsoft reciprocal license", "ms-rl"],
    "osl": ["open software license", "osl-2.1", "osl-3.0"],
    "afl": ["academic free license", "afl-2.1", "afl-3.0"],
    "upl": ["universal permissive license", "upl-1.0"],
    "blueoak": ["blue oak model license", "blueoak-1.0.0"],
    "mulan": ["mulan permissive software license", "mulanpsl-1.0", "mulanpsl-2.0"],
    "odbl": ["open database license", "odbl", "odbl-1.0"],
    "odc-by": ["open data commons attribution license", "odc-by", "odc-by-1.0"],
    "pddl": ["public domain dedication and license", "pddl-1.0"],
    "cc0": ["cc0", "cc0 universal", "cc0-1.0", "creative commons zero",
            "creativecommons.org/publicdomain/zero"],
    "cc-by-nc-nd": ["cc by-nc-nd", "cc-by-nc-nd-3.0", "cc-by-nc-nd-4.0",
                    "creative commons attribution-noncommercial-noderivs",
                    "creative commons attribution-noncommercial-noderivatives",
                    "creativecommons.org/licenses/by-nc-nd"],
    "cc-by-nc-sa": ["cc by-nc-sa", "cc-by-nc-sa-3.0", "cc-by-nc-sa-4.0",
                    "creative commons attribution-noncommercial-sharealike",
                    "creativecommons.org/licenses/by-nc-sa"],
    "cc-by-nc": ["cc by-nc", "cc-by-nc-3.0", "cc-by-nc-4.0",
                 "creative commons attribution-noncommercial",
                 "creative commons attribution-non-commercial", "creativecommons.org/licenses/by-nc"],
    "cc-by-nd": ["cc by-nd", "cc-by-nd-3.0", "cc-by-nd-4.0", "creative commons attribution-noderivs",
                 "creative commons attribution-noderivatives", "creativecommons.org/licenses/by-nd"],
    "cc-by-sa": ["cc by-sa", "cc-by-sa-3.0", "cc-by-sa-4.0", "creative commons attribution-sharealike",
                 "creative commons attribution-share alike", "creativecommons.org/licenses/by-sa"],
    "cc-by": ["cc by", "cc-by-3.0", "cc-by-4.0", "creative commons attribution",
              "creativecommons.org/licenses/by"],
}

# Names that are also other words or organisations: they count only where a license is stated.
SHORT_NAMES = {
    "apache": ["apache"], "mit": ["mit", "x11", "expat"], "bsd": ["bsd"], "isc": ["isc"],
    "mpl": ["mpl"], "epl": ["epl"], "artistic": ["artistic"], "boost": ["boost"], "zlib": ["zlib"],
    "unlicense": ["unlicense"], "python": ["psf"], "php": ["php"], "ruby": ["ruby"],
    "openssl": ["openssl"], "postgresql": ["postgresql"], "ncsa": ["ncsa"], "ofl": ["ofl"],
    "curl": ["curl"], "vim": ["vim"], "tcl": ["tcl"], "libtiff": ["libtiff"], "icu": ["icu"],
}

# Sentences of the license texts and of the notices that apply them.
SENTENCES = {
    "agpl": ["if your software can interact with users remotely through a computer network",
             "specifically designed to ensure cooperation with the community in the case of network "
             "server software"],
    "lgpl": ["this license the lesser general public license applies to some specially designated "
             "software packages", "gnu.org/licenses/lgpl"],
    "gfdl": ["permission is granted to copy, distribute and/or modify this document under the terms of "
             "the gnu free documentation license",
             "with no invariant sections, no front-cover texts, and no back-cover texts"],
    "gpl": ["this program is free software: you can redistribute it and/or modify it under the terms of "
            "the gnu general public license",
            "you should have received a copy of the gnu general public license along with this program",
            "the licenses for most software are designed to take away your freedom to share and change "
            "it", "the gnu general public license is a free, copyleft license for software and other "
            "kinds of works", "gnu.org/licenses/gpl"],
    "apache": ["you may not use this file except in compliance with the license",
               "unless required by applicable law or agreed to in writing, software distributed under "
               "the license is distributed on an as is basis",
               "this product includes software developed by the apache software foundation",
               "apache.org/licenses/license-2.0"],
    "mit": ["permission is hereby granted, free of charge, to any person obtaining a copy",
            "the above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the software", "opensource.org/licenses/mit"],
    "bsd": ["redistribution and use in source and binary forms, with or without modification",
            "redistributions of source code must retain the above copyright notice",
            "redistributions in binary form must reproduce the above copyright notice",
            "may be used to endorse or promote products derived from this software without specific "
            "prior written permission",
            "all advertising materials mentioning features or use of this software must display the "
            "following acknowledgement"],
    "isc": ["permission to use, copy, modify, and distribute this software for any purpose",
            "permission to use, copy, modify, and/or distribute this software for any purpose"],
    "mpl": ["this source code form is subject to the terms of the mozilla public license",
            "if a copy of the mpl was not distributed with this file, you can obtain one at",
            "the contents of this file are subject to the mozilla public license", "mozilla.org/mpl"],
    "epl": ["the accompanying program is provided under the terms of this eclipse public license",
            "eclipse.org/legal/epl"],
    "cddl": ["the contents of this file are subject to the terms of the common development and "
             "distribution license"],
    "eupl": ["licensed under the eupl"],
    "artistic": ["the intent of this document is to state the conditions under which a package may be "
                 "copied"],
    "boost": ["permission is hereby granted, free of charge, to any person or organization obtaining a "
              "copy of the software and accompanying documentation", "boost.org/license"],
    "zlib": ["the origin of this software must not be misrepresented",
             "altered source versions must be plainly marked as such",
             "this notice may not be removed or altered from any source distribution"],
    "unlicense": ["this is free and unencumbered software released into the public domain",
                  "free and unencumbered software released into the public domain",
                  "anyone is free to copy, modify, publish, use, compile, sell, or distribute this "
                  "software"],
    "wtfpl": ["you just do what the fuck you want to"],
    "python": ["psf hereby grants licensee a nonexclusive, royalty-free, world-wide license"],
    "php": ["this product includes php software, freely available from"],
    "openssl": ["this product includes software developed by the openssl project",
                "this product includes cryptographic software written by eric young"],
    "postgresql": ["permission to use, copy, modify, and distribute this software and its documentation "
                   "for any purpose, without fee, and without a written agreement is hereby granted"],
    "ofl": ["this font software is licensed under the sil open font license",
            "the font software may be sold as part of a larger software package"],
    "cc0": ["the person who associated a work with this deed has dedicated the work to the public "
            "domain"],
    "public-domain": ["dedicated to the public domain", "placed in the public domain",
                      "released into the public domain", "in the public domain"],
    "proprietary": ["proprietary and confidential", "confidential and proprietary",
                    "unauthorized copying of this file, via any medium, is strictly prohibited",
                    "this software is the confidential and proprietary information of"],
    "all-rights-reserved": ["all rights reserved", "alle rechte vorbehalten", "tous droits réservés",
                            "todos los derechos reservados"],
}
