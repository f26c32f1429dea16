"""Licences named in documents, recognised sentence by sentence.

Each text is split into sentences, which are brought to one form: lower case, single spaces, no punctuation but the dots
and hyphens inside versions and names. Sentences known from licence texts and statements have identifiers. Licences are often
wrapped, and statements often stand on a line of their own, so a text is read twice: once with sentences running on over line
breaks up to the end of the paragraph, and once with every line by itself. The sequence of a text's identifiers is then
matched against ordered rules; the first rule that fits takes its sentences, later rules may build on what it found, and
what no rule takes is reported as it is. Built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known licence sentences in normal form, by identifier.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction": "mit-grant",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "the software is provided as is without warranty of any kind": "as-is",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "as-is",
    "mit license": "mit",
    "the mit license": "mit",
    "the mit license mit": "mit",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "this project is licensed under the mit license": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "licensed under the apache license version 2.0": "apache-2.0",
    "licensed under the apache license version 2.0 the license": "apache-2.0",
    "apache license version 2.0 january 2004 http www.apache.org licenses": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-comply",
    "you may obtain a copy of the license at": "apache-copy",
    "you may obtain a copy of the license at http www.apache.org licenses license-2.0": "apache-copy",
    "you may obtain a copy of the license at http www.apache.org licenses license-2.0 unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache-copy",
    "this work is licensed under the gnu general public license version 2": "gpl-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "gnu general public license version 2 june 1991": "gpl-2.0",
    "gnu general public license version 3 29 june 2007": "gpl-3.0",
    "gnu lesser general public license version 2.1 february 1999": "lgpl-2.1",
    "gnu lesser general public license version 3 29 june 2007": "lgpl-3.0",
    "gnu affero general public license version 3 19 november 2007": "agpl-3.0",
    "either version 2 of the license or at your option any later version": "later-2.0",
    "either version 2.1 of the license or at your option any later version": "later-2.1",
    "either version 3 of the license or at your option any later version": "later-3.0",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "mozilla public license version 2.0": "mpl-2.0",
    "this source code form is subject to the terms of the mozilla public license v": "mpl-2.0",
    "licensed under cc by 4.0": "cc-by-4.0",
    "licensed under cc by-sa 4.0": "cc-by-sa-4.0",
    "licensed under cc by-nc 4.0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution 4.0 international license": "cc-by-4.0",
    "this work is licensed under a creative commons attribution-sharealike 4.0 international license": "cc-by-sa-4.0",
    "this work is licensed under a creative commons attribution-noncommercial 4.0 international license": "cc-by-nc-4.0",
    "all rights reserved": "reserved",
}

# The notice of the GNU licences names the licence and its version in one sentence or in two.
GNU = {"gpl": ("", "2.0", "3.0"), "lgpl": ("lesser ", "2.1", "3.0"), "agpl": ("affero ", "3.0")}
for _name, (_kind, *_versions) in GNU.items():
    _terms = f"you can redistribute it and or modify it under the terms of the gnu {_kind}general public license as published by the free software foundation"
    SENTENCES[_terms] = f"{_name}-terms"
    for _version in _versions:
        _later = f"either version {_version.removesuffix('.0')} of the license or at your option any later version"
        SENTENCES[f"{_terms} {_later}"] = f"{_name}-{_version}-or-later"

# Ordered rules: a sequence of sentence identifiers and the licence that it states. Longer statements come first. A name
# after "=" is a licence that an earlier rule found.
RULES = (
    (("mit-grant", "mit-notice", "as-is"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("mit",), "MIT"),
    (("isc",), "ISC"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("apache-2.0",), "Apache-2.0"),
    *((("=Apache-2.0", x), "Apache-2.0") for x in ("apache-comply", "apache-copy", "=Apache-2.0")),
    *(((f"{n}-terms", f"later-{v}"), f"{n.upper()}-{v}-or-later") for n, (_, *versions) in GNU.items() for v in versions),
    *(((f"{n}-{v}-or-later",), f"{n.upper()}-{v}-or-later") for n, (_, *versions) in GNU.items() for v in versions),
    # The full text of a GNU licence ends with the notice as an example.
    *(((f"{n}-{v}", f"={n.upper()}-{v}-or-later"), f"{n.upper()}-{v}-only") for n, (_, *versions) in GNU.items() for v in versions),
    *(((f"{n}-{v}",), f"{n.upper()}-{v}-only") for n, (_, *versions) in GNU.items() for v in versions),
    (("mpl-2.0",), "MPL-2.0"),
    (("cc-by-nc-4.0",), "CC-BY-NC-4.0"),
    (("cc-by-sa-4.0",), "CC-BY-SA-4.0"),
    (("cc-by-4.0",), "CC-BY-4.0"),
    # A copyright line's reservation says nothing beside a licence that grants the rights.
    *((pair, x) for x in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0") for pair in ((f"={x}", "reserved"), ("reserved", f"={x}"))),
    (("reserved",), "all-rights-reserved"),
)

ENDS = r"[.!?;:]+(?=\s|$)"
LINES = r"[\r\n]+"
PARAGRAPHS = r"\n[^\p{L}\p{N}\n]*\n"
LOOSE = r"[^\p{L}\p{N}.\-]+|(?<![\p{L}\p{N}])[.\-]+|[.\-]+(?![\p{L}\p{N}])"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order; those found in single lines only come last."""
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])

    def read(breaks: str) -> Column:
        normal = F.transform(F.split(F.lower(text), f"{breaks}|{ENDS}"), lambda s: F.trim(F.regexp_replace(s, LOOSE, " ")))
        return F.filter(F.transform(normal, lambda s: F.try_element_at(known, s)), lambda x: x.isNotNull())

    running = read(PARAGRAPHS)
    return F.concat(running, F.array_except(read(LINES), running))


def match_rules(ids: Column) -> Column:
    """Licences stated by a sequence of identifiers, in order of the text; identifiers that fit no rule stay."""
    line = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    for sequence, name in RULES:
        line = F.replace(line, F.lit(" " + "  ".join(sequence) + " "), F.lit(f" ={name} "))
    return F.transform(F.split(F.trim(line), r"\s+"), lambda x: F.ltrim(x, F.lit("=")))


def licence_scan(docs: DataFrame) -> DataFrame:
    """Rows of `docs` (doc_id, text) that state a licence: doc_id, licences, n_sentences, sentences, restricted.

    `licences` lists the distinct licences found, `sentences` the identifiers in order, and `restricted` tells whether
    one of them forbids commercial use or reserves all rights. Each row is judged by itself, repeated rows too; null and empty texts
    state nothing. Other columns are ignored.
    """
    found = docs.select("doc_id", sentence_ids(F.col("text")).alias("sentences")).filter(F.size("sentences") > 0)
    found = found.withColumn("licences", F.array_distinct(match_rules(F.col("sentences"))))
    restricted = F.arrays_overlap("licences", F.array(F.lit("CC-BY-NC-4.0"), F.lit("all-rights-reserved")))
    return found.select("doc_id", "licences", F.size("sentences").alias("n_sentences"), "sentences", restricted.alias("restricted"))
