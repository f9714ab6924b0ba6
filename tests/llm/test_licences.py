"""Licences are recognised by the notices and texts that projects really use."""

from __future__ import annotations

from vintage.llm.licences import scan_licences

WARRANTY = "This {} is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the licence for details."
GRANT = "you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version."
BSD = (
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
    "1. Redistributions of source code must retain the above copyright notice.\n"
    "2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n{}\n"
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, '
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)
ENDORSE = "3. Neither the name of Some Made-Up Society nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission."
ADVERTISING = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement:\n   This product includes software.\n"

NOTICES = [
    ("Released under the MIT License.", "MIT"),
    ("// SPDX-License-Identifier: MIT", "MIT"),
    ("# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
    ("This project is licensed under the terms of the Apache License 2.0.", "Apache-2.0"),
    ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", "Apache-2.0"),
    ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
    ("This program is licensed under the GNU GPL v3.", "GPL-3.0"),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 1, February 1989", "GPL-1.0"),
    (f"This program is free software: {GRANT.format('General Public License', 3)}\n\n{WARRANTY.format('program')}", "GPL-3.0"),
    (f"This program is free software; {GRANT.format('General Public License', 2)}\n\n{WARRANTY.format('program')}", "GPL-2.0"),
    (f"This library is free software; {GRANT.format('Lesser General Public License', 2.1)}\n\n{WARRANTY.format('library')}", "LGPL-2.1"),
    (f"This program is free software: {GRANT.format('Affero General Public License', 3)}\n\n{WARRANTY.format('program')}", "AGPL-3.0"),
    ("GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "LGPL-2.0"),
    ("Licensed under LGPLv3.", "LGPL-3.0"),
    ("GNU Free Documentation License\n Version 1.2, November 2002", "GFDL-1.2"),
    ("GNU Free Documentation License\n Version 1.3, 3 November 2008", "GFDL-1.3"),
    ("Licensed under the Mozilla Public License 1.1", "MPL-1.1"),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.", "MPL-2.0"),
    (BSD.format(""), "BSD-2-Clause"),
    (BSD.format(ENDORSE), "BSD-3-Clause"),
    (BSD.format(ADVERTISING + ENDORSE), "BSD-4-Clause"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.", "0BSD"),
    ("Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", "ISC"),
    ("Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following restrictions:", "Zlib"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("Released under the PostgreSQL License.", "PostgreSQL"),
    ("DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE\n Version 2, December 2004", "WTFPL"),
    ("Creative Commons Legal Code\n\nCC0 1.0 Universal\n", "CC0-1.0"),
    ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
    ("Eclipse Public License - v 1.0", "EPL-1.0"),
    ("Eclipse Public License - v 2.0", "EPL-2.0"),
    ("SPDX-License-Identifier: EUPL-1.2", "EUPL-1.2"),
    ('The "Artistic License"\n\nPreamble', "Artistic-1.0"),
    ("Licensed under the Artistic License 2.0", "Artistic-2.0"),
    ("SIL OPEN FONT LICENSE Version 1.1 - 26 February 2007", "OFL-1.1"),
    ("COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version 1.0", "CDDL-1.0"),
    ("Microsoft Public License (Ms-PL)", "MS-PL"),
    ("PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2", "PSF-2.0"),
    ("This work is licensed under a licence.\nLicensed under CC BY 4.0.", "CC-BY-4.0"),
    ("This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0"),
    ("Creative Commons Attribution-NonCommercial 4.0 International Public License", "CC-BY-NC-4.0"),
    ("Licensed under CC BY-ND 4.0", "CC-BY-ND-4.0"),
    ("Licensed under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"),
    ("Licensed under Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International", "CC-BY-NC-ND-4.0"),
]


def test_usual_notices_of_common_licences(spark):
    rows = [(i, f"Some words before.\n\n{text}\n\nAnd more after.") for i, (text, _) in enumerate(NOTICES)]
    got = {r.doc_id: r.licences for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {NOTICES[i][0]: found for i, found in got.items()} == {text: [licence] for text, licence in NOTICES}


def test_texts_about_licences_name_none(spark):
    rows = [
        (0, "We talked about whether it was licensed under the MIT License or not."),
        (1, "Licensed under the stars."),
        (2, WARRANTY.format("program")),
        (3, ""),
        (4, None),
        (5, "neither the name of " + "word " * 50_000),
    ]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in got} == {i: [] for i in range(6)}
