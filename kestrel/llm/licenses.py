"""Licence detection: known sentences become identifiers, and ordered rules match their sequence."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

# Full notices: (licence, text). Copyright lines vary and are not part of a rule.
NOTICES = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice shall be included in all copies or substantial portions of
     the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", """Redistributions of source code must retain the above copyright notice, this list of conditions
     and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
     of conditions and the following disclaimer in the documentation and/or other materials provided with the
     distribution. This software is provided by the copyright holders and contributors "as is" and any express or
     implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
     particular purpose are disclaimed."""),
    ("BSD-3-Clause", """Redistributions of source code must retain the above copyright notice, this list of conditions
     and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
     of conditions and the following disclaimer in the documentation and/or other materials provided with the
     distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
     promote products derived from this software without specific prior written permission."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License."""),
    ("GPL-2.0-or-later", """This program is free software; you can redistribute it and/or modify it under the terms of the
     GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at
     your option) any later version."""),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
     GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
     your option) any later version."""),
    ("LGPL-2.1-or-later", """This library is free software; you can redistribute it and/or modify it under the terms of the
     GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or
     (at your option) any later version."""),
    ("LGPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
     GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or
     (at your option) any later version."""),
    ("AGPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
     GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or
     (at your option) any later version."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

# How short statements name a licence.
NAMES = [
    ("MIT", "MIT License"),
    ("MIT", "MIT"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache-2.0"),
    ("GPL-2.0-only", "GNU General Public License, version 2"),
    ("GPL-3.0-only", "GNU General Public License, version 3"),
    ("LGPL-3.0-only", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "GNU Affero General Public License, version 3"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "BSD-3-Clause"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
]
# Every licence is also named by its SPDX identifier, and so are relatives that have no notice above.
_RELATIVES = ["LGPL-2.1-only"]
_SPDX = dict.fromkeys([*(licence for licence, _ in [*NOTICES, *NAMES]), *_RELATIVES])
NAMES += [(licence, licence) for licence in _SPDX if (licence, licence) not in NAMES]
# Earlier identifiers of the GNU licences leave out "only", and statements may add later versions to a name.
NAMES += [(licence, licence.removesuffix("-only")) for licence in _SPDX if licence.endswith("-only")]
NAMES += [
    (licence.replace("only", "or-later"), f"{name}{more}")
    for licence, name in NAMES
    if name.startswith("GNU")
    for more in (" or later", " or any later version", " or (at your option) any later version")
]

# Openings of a short statement, after normalisation; the rest of the sentence is a name.
_OPENING = (
    r"^(?:(?:this|the) (?:\w+ ){1,3}(?:is|are) )?(?:dual )?(?:licensed|released|distributed|published|available|provided)"
    r" under (?:the terms of )?(?:the |an |a )?|^spdx license identifier "
)
# The same opening within a sentence, with the name that follows it; whatever else the sentence says is cut off.
_STATEMENT = (
    r"\b(?:licensed|released|distributed|published|available|provided)\s+under\s+(?:the\s+terms\s+of\s+)?(?:(?:the|an|a)\s+)?("
    + "|".join(sorted({r"\s+".join(re.findall("[a-z0-9]+", name.lower())) for _, name in NAMES}, key=lambda name: (-len(name), name)))
    + r")(?![a-z0-9])"
)
# An SPDX line may join several identifiers, and may mark later versions by a plus sign.
_SPDX_LINE = r"(?<=spdx-license-identifier:[^\n]{0,200})"
_SPDX_JOIN = _SPDX_LINE + r"[ )]+(?:or|and|with)[ (]+"
# Names of several words can stand alone. A lone "MIT" or "ISC" is no statement unless the text has an
# opening or speaks of a licence elsewhere: "mit" is also a German word.
_HEADS = sorted({re.split(r"[^a-z0-9]", name.lower())[0] for _, name in NAMES if re.search(r"[^A-Za-z0-9]", name)} - {"mit"})
# Every notice, opening and name of several words holds one of these, so other texts need no closer look.
_CUE = (
    r"(?i)licen[sc]|permission|redistribut|copyright|free software|public domain|warrant"
    r"|(?:released|distributed|published|available|provided)[^a-z0-9]+under|\b(?:" + "|".join(_HEADS) + r")\b"
)
# The third clause of the BSD licence names an organisation, whose name may hold full stops.
_G = r"[^a-z0-9]+"
_ENDORSER = (
    rf"\bneither{_G}the{_G}names?{_G}of{_G}[\s\S]{{1,300}}?{_G}nor{_G}the{_G}names?{_G}of{_G}(?:its|their|the|any){_G}contributors\b"
)
_ANY_ENDORSER = "neither the name of the copyright holder nor the names of its contributors"
_SENTENCE_END = r"[.!?;:]+(?=\s|$)|\n\s*\n"
# The holder and year differ from text to text. They end what stands before them, and a notice may follow on the same line.
_HOLDER = (
    r"(?m)copyright[ ,:]*(?:\(c\)|©|\d{4}).*?(?=\b(?:"
    + "|".join(sorted({" ".join(text.lower().split()[:3]) for _, text in NOTICES}))
    + r")\b|$)"
)
_NOT_WORD = r"[^a-z0-9\n]+"


def _sentences_of(text: str) -> list[str]:
    """Normalised sentences of one of the tables above, split like the documents."""
    marked = re.sub(_SENTENCE_END, "\n\n", text.lower())
    plain = [re.sub(r"[^a-z0-9]+", " ", s).strip() for s in marked.split("\n\n")]
    return [re.sub(_OPENING, "", s) for s in plain if s]


def sentence_rules() -> tuple[dict[str, int], list[tuple[str, list[int]]]]:
    """The identifier of each known sentence, and for each rule its licence and identifiers in order."""
    identifiers: dict[str, int] = {}
    rules = []
    for licence, text in [*NOTICES, *NAMES]:
        rules.append((licence, [identifiers.setdefault(s, len(identifiers)) for s in _sentences_of(text)]))
    return identifiers, rules


def _identifiers(text: Column, known: dict[str, int], line_ends: bool) -> Column:
    """Known sentences of a text in order, as identifiers. With ``line_ends`` a line is also a sentence;
    without, a sentence may run over several lines."""
    alike = F.regexp_replace(F.lower(text), _ENDORSER, _ANY_ENDORSER)
    single = F.regexp_replace(F.regexp_replace(alike, _SPDX_LINE + r"\+", "-or-later"), _SPDX_JOIN, "\n\nspdx-license-identifier: ")
    alike = F.when(F.contains(alike, F.lit("spdx-license-identifier:")), single).otherwise(alike)
    marked = F.regexp_replace(F.regexp_replace(alike, _HOLDER, "\n\n"), _SENTENCE_END, "\n\n")
    words = F.regexp_replace(F.regexp_replace(marked, _NOT_WORD, " "), _STATEMENT, "\n\n$1\n\n")
    sentences = F.split(words, r"\n[\s]*" if line_ends else r"\n *\n[\s]*")
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    names = F.transform(sentences, lambda s: F.regexp_replace(F.trim(F.regexp_replace(s, r"\s+", " ")), _OPENING, ""))
    return F.filter(F.transform(names, lambda s: F.try_element_at(table, s)), lambda i: i.isNotNull())


def license_column(text: Column) -> Column:
    """``struct<licenses, sentences>``: the licences stated in a text, sorted, and the identifiers of the
    known sentences found in it, in order.

    Case, punctuation, comment marks and line breaks do not matter. A rule matches if its sentences follow
    each other with no other known sentence between them. A null or empty text states none.
    """
    known, rules = sentence_rules()
    none = F.array().cast("array<int>")
    gap = F.array(F.lit(-1))
    found = F.when(text.rlike(_CUE), F.concat(_identifiers(text, known, False), gap, _identifiers(text, known, True))).otherwise(none)
    table = F.array(*[F.struct(F.lit(licence).alias("license"), F.lit("," + ",".join(map(str, ids)) + ",").alias("ids")) for licence, ids in rules])

    def matched(ids: Column) -> Column:
        line = F.concat(F.lit(","), F.array_join(F.transform(ids, lambda i: i.cast("string")), ","), F.lit(","))
        licences = F.transform(F.filter(table, lambda r: F.contains(line, r["ids"])), lambda r: r["license"])
        return F.struct(
            F.array_sort(F.array_distinct(licences)).alias("licenses"),
            F.array_distinct(F.filter(ids, lambda i: i >= 0)).alias("sentences"),
        )

    return F.element_at(F.transform(F.array(F.coalesce(found, none)), matched), 1)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states, with the known sentences it holds."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", license_column(F.col("text")).alias("found"))
    return documents.select(
        "doc_id", F.size("found.licenses").alias("n_licenses"), F.array_join("found.licenses", ",").alias("licenses"), "found.sentences"
    )
