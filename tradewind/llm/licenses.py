"""Licence recognition by sentences and rules.

A licence notice is a sequence of well-known sentences. Each text is cut
wherever a sentence may end, and known sentences are looked for from one cut to
another. They may run over cuts in between, because line breaks before a
capital, colons and semicolons also stand inside sentences. The sequence of
their identifiers is matched against ordered rules. Whole notices come before
single sentences, so that a sentence which several licences share goes to the right one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.corpus import documents

# What differs from notice to notice: the holder's name, and what is licensed.
HOLDER = "[^=]{3,150}?"
WORK = "(?:program|library|software|file)"
# A sentence that names a licence may say what is under it, and go on after it.
SUBJECT, MORE = "(?:(?:this|the) [a-z]+ (?:is|are) )?", "(?: (?:and|which|as|see) [^=]{1,300}?)?"
GPL_REST = ("gpl-no-warranty", "gpl-details", "gpl-copy", "gpl-see")
# The GNU licences: the word before "general public license", the short name, and the versions.
GNU = (("", "GPL", ("3.0", "2.0")), ("lesser ", "LGPL", ("3.0", "2.1")), ("affero ", "AGPL", ("3.0",)))
GNU_VERSIONS = [(word, name, version) for word, name, versions in GNU for version in versions]
# Licences that a file may name by their identifier alone.
IDENTIFIERS = (
    "MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "Unlicense", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0",
    *(f"{name}-{version}{end}" for _, name, version in GNU_VERSIONS for end in ("", "-only", "-or-later")),
)


def _plain(text: str) -> str:
    return text.lower().replace("-", " ").replace(".", " ")


def _version(version: str) -> str:
    """A version as sentences write it: 3 or 3.0, but 2.1."""
    return version[0] + "(?: 0)?" if version.endswith(".0") else _plain(version)


def _gnu_grant(word: str, version: str) -> str:
    return (
        f"this {WORK} is free software you can redistribute it and or modify it under the terms of the gnu {word}general"
        f" public license as published by the free software foundation {version} of the license"
    )


# Known sentences, normalised: lower case, everything but letters and digits a space. They are patterns, in which
# every space may also be a cut, and which never run over a sentence found before.
SENTENCES = {
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the apache license version 2 0 the license": "apache-2",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "you may obtain a copy of the license at http www apache org licenses license 2 0": "apache-copy",
    "you may obtain a copy of the license at https www apache org licenses license 2 0": "apache-copy",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an"
    " as is basis without warranties or conditions of any kind either express or implied": "apache-as-is",
    "see the license for the specific language governing permissions and limitations under the license": "apache-see",
    f"{SUBJECT}(?:released|licensed|distributed|available) under the mit license{MORE}": "mit-named",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction": "mit-grant",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction including without limitation the rights"
    " to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to"
    " whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions"
    " of the software": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied": "as-is",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the"
    " warranties of merchantability fitness for a particular purpose and noninfringement": "as-is",
    "in no event shall the authors (?:or copyright holders )?be liable for any claim damages or other liability whether in an"
    " action of contract tort or otherwise arising from out of or in connection with the software or the use or other"
    " dealings in the software": "mit-liability",
    **{
        f"{SUBJECT}licensed under the gnu {word}general public license version {_version(version)}{MORE}": f"{name}-{version}"
        for word, name, version in GNU_VERSIONS
    },
    **{
        _gnu_grant(word, f"{either}version {_version(version)}") + later: f"{name}-{version}{end}"
        for word, name, version in GNU_VERSIONS
        for either, later, end in (("either ", " or at your option any later version", "-or-later"), ("", "", ""))
    },
    f"this {WORK} is distributed in the hope that it will be useful but without any warranty without even the implied"
    " warranty of merchantability or fitness for a particular purpose": "gpl-no-warranty",
    "see the gnu (?:lesser |affero )?general public license for more details": "gpl-details",
    f"you should have received a copy of the gnu (?:lesser |affero )?general public license along with this {WORK}": "gpl-copy",
    "if not see https? www gnu org licenses": "gpl-see",
    "if not write to the free software foundation inc [^=]{5,100}?": "gpl-see",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "if a copy of the mpl was not distributed with this file you can obtain one at https? (?:www )?mozilla org mpl 2 0": "mpl-copy",
    "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"
    " provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    f"the software is provided as is and {HOLDER} disclaims all warranties with regard to this software including all implied"
    " warranties of merchantability and fitness": "isc-as-is",
    f"in no event shall {HOLDER} be liable for any special direct indirect or consequential damages or any damages whatsoever"
    " resulting from loss of use data or profits whether in an action of contract negligence or other tortious action arising"
    " out of or in connection with the use or performance of this software": "isc-liability",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a"
    " compiled binary for any purpose commercial or non commercial and by any means": "unlicense-use",
    "in jurisdictions that recognize copyright laws the author or authors of this software dedicate any and all copyright"
    " interest in the software to the public domain": "unlicense-dedication",
    "we intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this"
    " software under copyright law": "unlicense-intent",
    "for more information please refer to https? unlicense org": "unlicense-see",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following"
    " disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following"
    " disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    f"neither the names? of {HOLDER} nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission": "bsd-endorse",
    f"the names? of {HOLDER} may not be used to endorse or promote products derived from this software without specific prior"
    " written permission": "bsd-endorse",
    f"this software is provided by {HOLDER} as is and any express or implied warranties"
    " including but not limited to the implied warranties of merchantability and fitness for a particular purpose are"
    " disclaimed": "bsd-as-is",
    f"in no event shall {HOLDER} be liable for any direct indirect incidental special exemplary"
    " or consequential damages including but not limited to procurement of substitute goods or services loss of use data or"
    " profits or business interruption however caused and on any theory of liability whether in contract strict liability"
    " or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the"
    " possibility of such damage": "bsd-liability",
    "licensed under cc by nc 4 0": "cc-by-nc-4",
    "licensed under cc by sa 4 0": "cc-by-sa-4",
    "licensed under cc by 4 0": "cc-by-4",
    **{
        f"this work is licensed under {article} creative commons attribution{kind} 4 0 international license": f"cc-by{key}-4"
        for article in ("a", "the")
        for kind, key in (("", ""), (" sharealike", "-sa"), (" noncommercial", "-nc"))
    },
    **{f"spdx license identifier {_plain(name)}": name for name in IDENTIFIERS},
    "all rights reserved": "all-rights-reserved",
}
# Rules in order: the sentences that must follow one another, and the licence that they make.
RULES = (
    (("apache-2", "apache-compliance", "apache-copy", "apache-as-is", "apache-see"), "Apache-2.0"),
    (("apache-2", "apache-compliance", "apache-copy"), "Apache-2.0"),
    (("mit-grant", "mit-notice", "as-is", "mit-liability"), "MIT"),
    (("mit-grant", "mit-notice", "as-is"), "MIT"),
    *(
        ((f"{name}-{version}{end}", *GPL_REST[:n]), f"{name}-{version}{end}")
        for _, name, version in GNU_VERSIONS
        for end in ("-or-later", "")
        for n in (4, 3, 2, 1)
    ),
    (("mpl-2", "mpl-copy"), "MPL-2.0"),
    (("isc-grant", "isc-as-is", "isc-liability"), "ISC"),
    (
        ("unlicense", "unlicense-use", "unlicense-dedication", "unlicense-intent", "as-is", "mit-liability", "unlicense-see"),
        "Unlicense",
    ),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-as-is", "bsd-liability"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is", "bsd-liability"), "BSD-2-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("apache-2",), "Apache-2.0"),
    (("mit-named",), "MIT"),
    (("mit-grant",), "MIT"),
    (("mpl-2",), "MPL-2.0"),
    (("isc-grant",), "ISC"),
    (("unlicense",), "Unlicense"),
    *(((name,), name) for name in IDENTIFIERS),
    (("cc-by-nc-4",), "CC-BY-NC-4.0"),
    (("cc-by-sa-4",), "CC-BY-SA-4.0"),
    (("cc-by-4",), "CC-BY-4.0"),
    (("all-rights-reserved",), "Proprietary"),
)
# Words one of which every known sentence has.
CUES = r"licen[sc]e|permission|copyright|warranty|redistribut|rights[\s*#/>-]+reserved|unencumbered"
# Sentences may end at a full stop or a new line that starts with a capital; list marks and comment signs don't count.
SENTENCE_END = r"(?<=[.!?;:])\s+|\n\s*\n|\n(?=[\s*#/>-]*[A-Z])"
NO_SENTENCE = ""


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of ``text``, in order; an empty string for others with a licence cue."""
    parts = F.transform(F.split(text, SENTENCE_END), lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
    whole = F.concat(F.lit("|"), F.array_join(F.filter(parts, lambda s: s != ""), "|"), F.lit("|"))
    # The longest go first, so that none is taken for its own beginning. A list mark may stand before a sentence.
    marked = reduce(
        lambda found, s: F.regexp_replace(found, rf"\|(?:[0-9] )?{s.replace(' ', '[ |]')}(?=\|)", f"|={SENTENCES[s]}"),
        sorted(SENTENCES, key=len, reverse=True),
        whole,
    )
    with_cue = F.filter(F.split(marked, r"\|"), lambda s: s.startswith("=") | s.rlike(CUES))
    return F.transform(with_cue, lambda s: F.when(s.startswith("="), F.substring(s, 2, 100)).otherwise(NO_SENTENCE))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named in ``docs`` (doc_id, text): doc_id, licenses, sentences, n_unmatched.

    ``licenses`` has every licence once, sorted. ``sentences`` are the identifiers
    of the sentences with a licence cue, and ``n_unmatched`` counts those that no rule
    used, unknown ones included. Texts without such a sentence, null ones too, give no row.
    """
    with_cue = docs.select("doc_id", "text").where(F.lower("text").rlike(CUES))
    found = with_cue.select("doc_id", sentence_ids(F.col("text")).alias("sentences")).where(F.size("sentences") > 0)
    rules = F.array(*(F.struct(F.lit(f"|{'||'.join(ids)}|").alias("ids"), F.lit(name).alias("name")) for ids, name in RULES))
    start = F.struct(
        F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|")).alias("rest"),
        F.array().cast("array<string>").alias("names"),
    )
    matched = F.aggregate(
        rules,
        start,
        lambda state, rule: F.when(
            F.contains(state["rest"], rule["ids"]),
            F.struct(
                F.replace(state["rest"], rule["ids"], F.lit("")).alias("rest"),
                F.array_append(state["names"], rule["name"]).alias("names"),
            ),
        ).otherwise(state),
    )
    rest = F.col("matched.rest")
    return found.withColumn("matched", matched).select(
        "doc_id",
        F.array_sort(F.array_distinct("matched.names")).alias("licenses"),
        "sentences",
        (F.length(rest) - F.length(F.replace(rest, F.lit("|"), F.lit("")))).cast("long").alias("marks"),
    ).select("doc_id", "licenses", "sentences", F.expr("marks div 2").alias("n_unmatched"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences named in the documents."""
    return scan_licenses(documents(spark, base))
