"""Recognise licences by their sentences.

Known licence sentences are looked for in the normalised text, between sentence
ends or filling whole lines; the sequence of what was found is then matched
against rules, each an ordered list of sentences.  Everything is built from Spark
functions, without a shuffle.

All sentences are written normalised: lower case, words and numbers only.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AS_PUBLISHED = "as published by the free software foundation either version {} of the license or at your option any later version"
_HOPE = "is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"
_GNU = {"GPL": "general public license", "LGPL": "lesser general public license", "AGPL": "affero general public license"}
_GNU_VERSIONS = (("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3"))
_CREATIVE_COMMONS = {
    "BY": "attribution",
    "BY-SA": "attribution sharealike",
    "BY-NC": "attribution noncommercial",
    "BY-ND": "attribution noderivatives",
    "BY-NC-SA": "attribution noncommercial sharealike",
    "BY-NC-ND": "attribution noncommercial noderivatives",
}

#: Sentences of licence texts and notices, with their identifiers.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "the above copyright notice and this permission notice including the next paragraph shall be included in all copies or substantial portions of the software": "mit-notice",
    "version 2 0 january 2004": "title-apache-2",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "as-is",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2-notice",
    "you may obtain a copy of the license at": "apache-2-copy",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "bsd-advertising",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed": "bsd-as-is",
    "this software is provided by the regents and contributors as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed": "bsd-as-is",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "0bsd-grant",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions": "zlib-grant",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted provided that the above copyright notice and this paragraph and the following two paragraphs appear in all copies": "postgresql-grant",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2-notice",
    "use modification and distribution are subject to the boost software license version 1 0": "bsl-notice",
    "distributed under the boost software license version 1 0": "bsl-notice",
}

#: Sentences that name an owner: the words before it, the words after it, the identifier.
OWNER_SENTENCES = (
    ("neither the name of", "may be used to endorse or promote products derived from this software without specific prior written permission", "bsd-endorse"),
    ("neither the names of", "may be used to endorse or promote products derived from this software without specific prior written permission", "bsd-endorse"),
)

#: Title lines of licence texts.
TITLES = {
    "GPL-1.0": "gnu general public license version 1 february 1989",
    "GPL-2.0": "gnu general public license version 2 june 1991",
    "GPL-3.0": "gnu general public license version 3 29 june 2007",
    "LGPL-2.0": "gnu library general public license version 2 june 1991",
    "LGPL-2.1": "gnu lesser general public license version 2 1 february 1999",
    "LGPL-3.0": "gnu lesser general public license version 3 29 june 2007",
    "AGPL-3.0": "gnu affero general public license version 3 19 november 2007",
    "GFDL-1.2": "gnu free documentation license version 1 2 november 2002",
    "GFDL-1.3": "gnu free documentation license version 1 3 3 november 2008",
    "Apache-2.0": "apache license version 2 0 january 2004",
    "MPL-1.1": "mozilla public license version 1 1",
    "MPL-2.0": "mozilla public license version 2 0",
    "EPL-1.0": "eclipse public license v 1 0",
    "EPL-2.0": "eclipse public license v 2 0",
    "EUPL-1.2": "eupl the european union 2007 2016",
    "BSL-1.0": "boost software license version 1 0 august 17th 2003",
    "CC0-1.0": "cc0 1 0 universal",
    "WTFPL": "do what the fuck you want to public license version 2 december 2004",
    "Artistic-1.0": "the artistic license",
    "Artistic-2.0": "the artistic license 2 0",
    "OFL-1.1": "sil open font license version 1 1 26 february 2007",
    "CDDL-1.0": "common development and distribution license cddl version 1 0",
    "MS-PL": "microsoft public license ms pl",
    "PSF-2.0": "python software foundation license version 2",
} | {f"CC-{short}-4.0": f"creative commons {long} 4 0 international public license" for short, long in _CREATIVE_COMMONS.items()}

#: How a notice begins; a licence name follows.
NOTICES = {
    "licensed under": "licensed",
    "released under": "released",
    "distributed under": "distributed",
    "available under": "available",
    "this work is licensed under": "work",
    "this project is licensed under": "project",
    "this software is licensed under": "software",
    "this program is licensed under": "program",
    "this file is licensed under": "file",
    "spdx license identifier": "spdx",
}

#: What notices call a licence, besides its short identifier; "the" and "license" around a name are optional.
NAMES = {
    "MIT": ("expat",),
    "Apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache license v2 0"),
    "MPL-1.1": ("mozilla public license version 1 1", "mozilla public license 1 1"),
    "MPL-2.0": ("mozilla public license version 2 0", "mozilla public license 2 0", "mozilla public license v2 0"),
    "BSD-2-Clause": ("simplified bsd", "2 clause bsd"),
    "BSD-3-Clause": ("new bsd", "modified bsd", "3 clause bsd"),
    "BSD-4-Clause": ("original bsd", "4 clause bsd"),
    "0BSD": ("zero clause bsd",),
    "ISC": (),
    "Zlib": (),
    "Unlicense": (),
    "PostgreSQL": (),
    "WTFPL": (),
    "CC0-1.0": ("cc0", "creative commons zero v1 0 universal", "cc0 1 0 universal"),
    "BSL-1.0": ("boost software license 1 0", "boost software license version 1 0"),
    "EPL-1.0": ("eclipse public license 1 0", "eclipse public license v1 0"),
    "EPL-2.0": ("eclipse public license 2 0", "eclipse public license v2 0"),
    "EUPL-1.2": ("european union public licence 1 2",),
    "Artistic-2.0": ("artistic license 2 0",),
    "OFL-1.1": ("sil open font license version 1 1", "sil open font license 1 1"),
    "CDDL-1.0": ("common development and distribution license 1 0",),
    "MS-PL": ("microsoft public license",),
    "PSF-2.0": ("python software foundation license version 2",),
}


def _words(text: str) -> str:
    return re.sub("[^a-z0-9]+", " ", text.lower())


def _slug(licence: str) -> str:
    """The name of a licence inside sentence identifiers, such as ``apache-2`` or ``lgpl-2-1``."""
    return licence.lower().removesuffix(".0").replace(".", "-")


def _gnu_licence(family: str, version: str) -> str:
    return f"{family}-{version}" if "." in version else f"{family}-{version}.0"


def _known_names() -> dict[str, str]:
    """Licence names as they stand in notices, with the licences' short names."""
    names = {name: licence for licence, others in NAMES.items() for name in (_words(licence), *others)}
    for family, version in _GNU_VERSIONS:
        licence, number = _gnu_licence(family, version), _words(version)
        long, short = f"gnu {_GNU[family]}", family.lower()
        forms = [f"{name} {mark}{number}" for name in (long, f"gnu {short}", short) for mark in ("version ", "v", "")]
        forms += [f"{short}v{number}", *(_words(licence) + end for end in ("", " only", " or later"))]
        names |= dict.fromkeys(forms, licence)
    for (short, long), (version, where) in product(_CREATIVE_COMMONS.items(), (("3.0", "unported"), ("4.0", "international"))):
        licence, number = f"CC-{short}-{version}", _words(version)
        forms = (_words(licence), f"creative commons {long} {number}", f"creative commons {long} {number} {where}")
        names |= dict.fromkeys(forms, licence)
    return names


def _known_sentences() -> dict[str, str]:
    """Fixed sentences, including titles and the grants of the GNU licences, with their identifiers."""
    known = SENTENCES | {title: f"title-{_slug(licence)}" for licence, title in TITLES.items()}
    for thing, (family, version) in product(("program", "library"), _GNU_VERSIONS):
        grant = f"you can redistribute it and or modify it under the terms of the gnu {_GNU[family]} {_AS_PUBLISHED.format(_words(version))}"
        name = f"{_slug(_gnu_licence(family, version))}-free"
        known |= {grant: name, f"this {thing} is free software {grant}": name}
        known[f"this {thing} {_HOPE}"] = "gnu-hope"
    return known


def _rules() -> list[tuple[str, tuple[str, ...]]]:
    """Licences and the sentences that must follow each other.

    Other known sentences may stand between two items, but not inside an item
    that lists several, parted by blanks.
    """
    begins = "(?:" + "|".join(NOTICES.values()) + ")"
    return [
        ("MIT", ("mit-grant", "mit-notice", "as-is")),
        ("Apache-2.0", ("apache-2-notice", "apache-2-copy")),
        ("BSD-2-Clause", ("bsd-grant", "bsd-binary bsd-as-is")),
        ("BSD-3-Clause", ("bsd-grant", "bsd-binary bsd-endorse")),
        ("BSD-4-Clause", ("bsd-grant", "bsd-advertising", "bsd-endorse")),
        ("ISC", ("isc-grant",)),
        ("0BSD", ("0bsd-grant",)),
        ("Zlib", ("zlib-grant",)),
        ("Unlicense", ("unlicense",)),
        ("PostgreSQL", ("postgresql-grant",)),
        ("MPL-2.0", ("mpl-2-notice",)),
        ("BSL-1.0", ("bsl-notice",)),
        *((_gnu_licence(*gnu), (f"{_slug(_gnu_licence(*gnu))}-free", "gnu-hope")) for gnu in _GNU_VERSIONS),
        *((licence, (f"title-{_slug(licence)}",)) for licence in TITLES),
        *((licence, (f"{begins}-{_slug(licence)}",)) for licence in sorted(set(_known_names().values()))),
    ]


#: Between words, and around a sentence: a bar ends a sentence, a line end may.
_GAP = "[ \\n]+"
_BORDER = "[|\\n]"
#: An owner's name has at most this many words.
_OWNER_WORDS = 30


def _normalised(text: Column) -> Column:
    """Lower-case words and numbers, a blank between them, sentences parted by a bar.

    A sentence ends at a full stop, colon, question or exclamation mark before
    white space, at a line end after such a mark, or at an empty line.  Other line
    ends stay, since a heading or a line of code often has no mark at its end.  The
    colon of a licence tag and the stop of "v." end nothing: the licence or its
    version follows.
    """
    ended = F.regexp_replace(F.lower(text), r"[.:?!](?<!\bv\.|license-identifier:)[\"')]*(?:\s+|$)|\n\s*\n", "|")
    return F.regexp_replace(ended, r"[^a-z0-9|\n]+", " ")


def _any_of(sentences: list[str], gap: str) -> str:
    """Matches one of the sentences, of those with the same first word the longest that fits.

    A text is compared with the first words only, until one of them is found.
    """
    endings: dict[str, list[str]] = {}
    for sentence in sorted(sentences, key=len, reverse=True):
        first, blank, rest = sentence.partition(" ")
        endings.setdefault(first, []).append((blank + rest).replace(" ", gap))
    return "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in endings.items()) + ")"


def _notice_pattern(gap: str) -> str:
    """Matches a notice; its groups are how it begins and the licence name."""
    begins, names = _any_of(list(NOTICES), gap), _any_of(list(_known_names()), gap)
    return f"({begins}){gap}(?:the{gap})?(?:terms{gap}of{gap}(?:the{gap})?)?({names})(?:{gap}licen[cs]e)?"


def _owner_pattern(before: str, after: str, gap: str) -> str:
    return f"{before} ".replace(" ", gap) + f"(?:[a-z0-9]+{gap}){{1,{_OWNER_WORDS}}}?" + after.replace(" ", gap)


def _sentence_pattern() -> str:
    """Matches any known sentence that fills whole lines or stands between sentence ends."""
    owners = [_owner_pattern(before, after, _GAP) for before, after, _ in OWNER_SENTENCES]
    known = "|".join([_any_of(list(_known_sentences()), _GAP), *owners, _notice_pattern(_GAP)])
    return f"(?:^|{_BORDER}) ?({known})(?= ?(?:{_BORDER}|$))"


def _lookup(table: dict[str, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in table.items() for x in pair]), key)


def _identifier(sentence: Column) -> Column:
    """The identifier of a matched sentence with single blanks between its words."""
    notice = f"^{_notice_pattern(' ')}$"
    begin, name = (F.regexp_extract(sentence, notice, group) for group in (1, 2))
    slugs = {name: _slug(licence) for name, licence in _known_names().items()}
    owners = [F.when(sentence.rlike(f"^{_owner_pattern(before, after, ' ')}$"), F.lit(name)) for before, after, name in OWNER_SENTENCES]
    return F.coalesce(_lookup(_known_sentences(), sentence), *owners, F.concat_ws("-", _lookup(NOTICES, begin), _lookup(slugs, name)))


def scan_licences(docs: DataFrame, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The licences that each text names or contains; one row per input row.

    Adds ``sentences``, the identifiers of all licence sentences in their order,
    and ``licences``, the sorted names of the rules they fulfil.  Both are empty
    for texts without licence sentences and for null texts.
    """
    text = _normalised(F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")))
    matches = F.regexp_extract_all(text, F.lit(_sentence_pattern()), F.lit(1))
    found = F.transform(matches, lambda s: _identifier(F.regexp_replace(s, _GAP, " ")))
    sequence = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    rules: dict[str, list[str]] = {}
    for licence, sentences in _rules():
        rules.setdefault(licence, []).append(" (?:.* )?".join(sentences))
    fulfilled = [F.when(sequence.rlike(f" (?:{'|'.join(ways)}) "), F.lit(licence)) for licence, ways in rules.items()]
    named = F.when(F.size("sentences") > 0, F.array_sort(F.array_distinct(F.array_compact(F.array(*fulfilled)))))
    return docs.select(*[F.col(f"`{c}`") for c in keep], found.alias("sentences")).withColumn(
        "licences", F.coalesce(named, F.array().cast("array<string>"))
    )
