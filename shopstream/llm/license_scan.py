"""Recognition of licence notices from their sentences.

A text is reduced to its words and the places where sentences can begin and end.
Known licence sentences are searched in it; they may run across such places, as
notices break their lines and use colons and semicolons differently. The
identifiers found, in text order, are then matched with rules: a rule names a
licence and the sentences that must follow each other to grant it. All steps
are built-in Spark expressions on one row, without a shuffle.

SPDX lines name licences themselves, so any identifier in them is taken as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _under(name: str) -> str:
    """Wordings of a one-sentence notice that puts something under a licence."""
    subject = "(?:(?:(?:this|the|all|its|our) (?:[a-z0-9]+\\s){1,4}|it )(?:is|are) )?"
    granted = "(?:licensed|released|distributed|published|provided|(?:made )?available)(?: to you)?"
    return f"{subject}{granted} under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?{name}(?: see(?:\\s[a-z0-9]+){{1,12}})?"


def _creative_commons(short: str, long: str) -> str:
    return _under(f"(?:cc {short} 4 0|creative commons {long} 4 0)(?: international)?(?: public)?(?: licen[sc]e)?(?: cc {short} 4 0)?")


def _gnu(name: str, version: str) -> str:
    """The first sentence of the notice that GNU licences ask for."""
    return f"(?:[a-z0-9]+\\s){{1,4}}is free software you can redistribute it and or modify it under the terms of the gnu {name} as published by the free software foundation either version {version} of the license or at your option any later version"


def _version(number: str) -> str:
    return f"(?: version| v)? ?v?{number}(?: or (?:any )?later| only)?(?: licen[sc]e)?"


_ISC = "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"

#: Known licence sentences by identifier, as patterns over words in normal form.
#: Free words are joined by ``\\s``: they stay within one sentence.
SENTENCES = {
    "apache-notice": f"(?:{_under('apache(?: software)? licen[sc]e(?: version)? 2 0(?: the licen[sc]e)?')}|{_under('apache 2 0(?: licen[sc]e)?')}|the asf licenses this file to you under the apache license version 2 0 the license)",
    "apache-comply": "you may not use (?:this|these) (?:file|files|work|software) except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at(?: https? www apache org licenses license 2 0(?: txt| html)?)?",
    "apache-warranty": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-notice": _under("mit licen[sc]e(?: mit)?"),
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "gpl3-notice": _under("(?:gnu (?:general public licen[sc]e|gpl)|gpl)(?: version| v)? ?v?3(?: 0)?(?: licen[sc]e)?"),
    "gpl-redistribute": _gnu("general public license", "3"),
    "gpl2-redistribute": _gnu("general public license", "2"),
    "lgpl-notice": _under("(?:gnu )?(?:lesser general public licen[sc]e|lgpl)" + _version("3(?: 0)?")),
    "lgpl2-notice": _under("(?:gnu )?(?:lesser general public licen[sc]e|lgpl)" + _version("2 1")),
    "lgpl-redistribute": _gnu("lesser general public license", "3"),
    "lgpl2-redistribute": _gnu("lesser general public license", "2 1"),
    "agpl-notice": _under("(?:gnu )?(?:affero general public licen[sc]e|agpl)" + _version("3(?: 0)?")),
    "agpl-redistribute": _gnu("affero general public license", "3"),
    "gpl-hope": "(?:[a-z0-9]+\\s){1,4}is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the names? of (?:[a-z0-9]+\\s){1,10}nor the names of (?:its|any|the) contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "mpl-form": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-notice": _under("(?:mozilla public licen[sc]e|mpl)" + _version("2 0")),
    "isc-notice": _under("isc licen[sc]e"),
    "isc-grant": f"{_ISC} provided that the above copyright notice and this permission notice appear in all copies",
    "zero-bsd-grant": _ISC,
    "boost-notice": _under("boost software licen[sc]e" + _version("1 0")),
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc0-notice": _under("(?:creative commons )?(?:cc0|zero)(?: 1 0)?(?: universal)?(?: public domain dedication)?(?: licen[sc]e)?"),
    "cc0-waiver": "to the extent possible under law (?:[a-z0-9]+\\s){1,12}waived all copyright and related or neighbou?ring rights to(?:\\s[a-z0-9]+){1,12}",
    "cc-by": _creative_commons("by", "attribution"),
    "cc-by-sa": _creative_commons("by sa", "attribution share(?: )?alike"),
    "cc-by-nc": _creative_commons("by nc", "attribution non(?: )?commercial"),
    "cc-by-nd": _creative_commons("by nd", "attribution no(?: )?deriv(?:ative)?s"),
}

#: Licence and the sentences that grant it, in order.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-comply", "apache-copy", "apache-warranty"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl-redistribute", "gpl-hope"]),
    ("GPL-2.0-or-later", ["gpl2-redistribute", "gpl-hope"]),
    ("LGPL-3.0", ["lgpl-notice"]),
    ("LGPL-2.1", ["lgpl2-notice"]),
    ("LGPL-3.0-or-later", ["lgpl-redistribute", "gpl-hope"]),
    ("LGPL-2.1-or-later", ["lgpl2-redistribute", "gpl-hope"]),
    ("AGPL-3.0", ["agpl-notice"]),
    ("AGPL-3.0-or-later", ["agpl-redistribute", "gpl-hope"]),
    ("MPL-2.0", ["mpl-form"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("ISC", ["isc-notice"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["zero-bsd-grant"]),
    ("BSL-1.0", ["boost-notice"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-ND-4.0", ["cc-by-nd"]),
]


#: Words of which every known sentence has at least one; texts without them need no search.
_TELLING = r"(?i)licen[sc]e|apache|gnu|gpl|copyright|permission|warranty|redistribution|endorse|creative|public domain|(?<![a-z0-9])(?:mit|cc|cc0|mpl)(?![a-z0-9])"
#: End of a sentence or paragraph, or a line's end before a capital letter.
_EDGE = r"[.!?:;][^\w\s]*(?=\s|$)|\n(?=[^\w\n]*(?:\n|[A-Z]))"
#: An SPDX line's licences, with AND, OR and WITH between them.
_SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
_SPDX = rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"


def normal(text: Column) -> Column:
    """Lower-case words of letters and digits, with one space between them.

    A word ``|`` stands where a sentence can begin or end, also at both ends.
    """
    words = F.regexp_replace(F.lower(F.regexp_replace(text, _EDGE, " | ")), "[^a-z0-9|]+", " ")
    return F.concat(F.lit("| "), F.trim(F.regexp_replace(words, r"\|", " | ")), F.lit(" |"))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A known sentence begins and ends where sentences can, whatever stands
    between its words.
    """
    any_known = "|".join(SENTENCES.values()).replace(" ", r"[ |]+")
    found = F.regexp_extract_all(normal(text), F.lit(rf"\|[ |]*(?:[0-9]+ )?({any_known})(?= +\|)"), F.lit(1))
    name = lambda s: F.coalesce(*(F.when(s.rlike(f"^(?:{known})$"), F.lit(name)) for name, known in SENTENCES.items()))
    ids = F.transform(F.transform(found, lambda s: F.regexp_replace(s, "[ |]+", " ")), name)
    return F.when(text.rlike(_TELLING), ids).otherwise(F.array().cast("array<string>"))


def spdx_ids(text: Column) -> Column:
    """Licences that SPDX lines name, in order, without exceptions; a plus sign means later versions too."""
    lines = F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1))
    names = F.flatten(F.transform(lines, lambda line: F.split(F.regexp_replace(line, r"\s+WITH\s+[^\s)]+|[()]", ""), r"\s+(?:AND|OR)\s+")))
    names = F.transform(names, lambda name: F.regexp_replace(name, r"\+$", "-or-later"))
    return F.when(text.contains("SPDX-License-Identifier"), names).otherwise(F.array().cast("array<string>"))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, sentence_ids and licenses.

    ``licenses`` lists, sorted, each licence that an SPDX line names or that has
    a rule whose sentences occur in the text in the rule's order, others between
    them or not. A longer rule takes the place of one that is its beginning,
    notice by notice. Null and empty texts have none. Rows may repeat; each gets
    its own result.
    """
    found = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))

    def granted(rule: list[str]) -> Column:
        # A notice goes on until its first sentence comes again.
        longer = "".join(rf"(?!(?:(?!{rule[0]} )\S+ )*{other[len(rule)]} )" for _, other in RULES if len(other) > len(rule) and other[: len(rule)] == rule)
        return found.rlike(" " + " (?:.* )?".join(rule) + " " + longer)

    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.array_compact(F.array(*(F.when(granted(rule), F.lit(name)) for name, rule in RULES)))
    known = F.when(F.size("sentence_ids") > 0, known).otherwise(F.array().cast("array<string>"))
    rows = documents.select("doc_id", sentence_ids(text).alias("sentence_ids"), spdx_ids(text).alias("spdx"))
    return rows.select("doc_id", "sentence_ids", F.array_sort(F.array_distinct(F.concat(known, "spdx"))).alias("licenses"))
