"""Licences named or quoted in texts, recognised sentence by sentence.

Sentences are normalised and looked up among known licence sentences. The order
in which a document's known sentences follow each other is then matched against
rules. Only DataFrame functions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.sources.tables import read_table

# Known sentences of licence texts and notices, by identifier.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-licensed": "Licensed under the MIT License.",
    "mit-grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    "mit-condition": """The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "as-is": """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License.""",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant-3": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    "gpl-grant-2": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation; either version 2 of the License, or
        (at your option) any later version.""",
    "gpl-warranty": """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "bsd-grant": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met:""",
    "cc-by-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-notice": """This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International
        License.""",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "lgpl-grant-2.1": """This library is free software; you can redistribute it and/or modify it under the terms of the
        GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the
        License, or (at your option) any later version.""",
    "lgpl-grant-3": """This library is free software: you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version.""",
    "agpl-grant-3": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Affero General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version.""",
    "mpl-grant": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    "isc-grant": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "cc0-grant": """To the extent possible under law, the author(s) have dedicated all copyright and related and
        neighboring rights to this software to the public domain worldwide.""",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
}

# Notices in one sentence: one of the openings, one of the licence's names, and one of the endings.
OPENINGS = ["Released under", "Licensed under", "Distributed under", "Available under",
            *[f"This {thing} is {verb} under" for thing in ("project", "work", "software", "program", "library", "code")
              for verb in ("licensed", "released", "distributed")]]
ENDINGS = ["", *[f"see the {file} file for details" for file in (
    "LICENSE", "LICENSE.md", "LICENSE.txt", "[LICENSE](LICENSE)", "[LICENSE.md](LICENSE.md)", "[LICENSE.txt](LICENSE.txt)")]]
NAMES = {
    "MIT": ["the MIT License", "the MIT licence", "MIT"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache-2.0"],
    "GPL-2.0-only": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GNU GPL v2",
                     "the GPLv2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GNU GPL v3",
                     "the GPLv3"],
    "LGPL-2.1-only": ["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1",
                      "the GNU LGPL v2.1", "the LGPLv2.1"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0",
                      "the GNU LGPL v3", "the LGPLv3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0",
                      "the GNU AGPL v3", "the AGPLv3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License, v. 2.0",
                "the Mozilla Public License 2.0", "the MPL 2.0", "MPL-2.0"],
    "ISC": ["the ISC License", "ISC"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "BSD-3-Clause"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0", "the CC0 1.0 Universal License"],
    "Unlicense": ["the Unlicense", "the Unlicense License"],
    **{f"CC-{code}-4.0": [f"CC {code} 4.0", f"a Creative Commons {name} 4.0 International License",
                          f"the Creative Commons {name} 4.0 International License"]
       for code, name in {
           "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
           "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
           "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
}

# Licences by the known sentences that must follow each other, with no other known one between.
RULES = [
    ("MIT", ["mit-notice"]), ("MIT", ["mit-notice-licensed"]), ("MIT", ["mit-grant", "mit-condition", "as-is"]),
    ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-grant"]),
    ("Apache-2.0", ["apache-grant", "apache-copy"]),
    ("GPL-3.0-only", ["gpl3-notice"]), ("GPL-3.0-or-later", ["gpl-grant-3", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl-grant-2", "gpl-warranty"]), ("BSD", ["bsd-grant"]),
    ("CC-BY-4.0", ["cc-by-notice"]), ("CC-BY-SA-4.0", ["cc-by-sa-notice"]), ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("LGPL-2.1-or-later", ["lgpl-grant-2.1"]), ("LGPL-3.0-or-later", ["lgpl-grant-3"]),
    ("AGPL-3.0-or-later", ["agpl-grant-3"]), ("MPL-2.0", ["mpl-grant"]), ("ISC", ["isc-grant"]),
    ("CC0-1.0", ["cc0-grant"]), ("Unlicense", ["unlicense-grant"]),
    *[(licence, [f"{licence} notice"]) for licence in NAMES],
]


def normalised(sentence: Column) -> Column:
    """Lower-case words joined by one space, without punctuation or comment signs."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _plain(sentence: str) -> str:
    """As ``normalised``, for the known sentences."""
    return re.sub(r"[\W_]+", " ", sentence.lower()).strip()


def wordings() -> dict[str, str]:
    """Identifiers of all known sentences by their normalised words."""
    notices = {_plain(f"{opening} {name} {ending}"): f"{licence} notice"
               for licence, names in NAMES.items() for name in names for opening in OPENINGS for ending in ENDINGS}
    return notices | {_plain(wording): sentence for sentence, wording in SENTENCES.items()}


def _breaks() -> str:
    """Where sentences end: after a full stop or colon, and at a line end before
    the first words of a known sentence, since lines may lack a full stop. The "v."
    of a version and the colon in "free software: you can redistribute it" end none."""
    # Three words, as the lines of a longer sentence may begin with two of them.
    starts = sorted({r"[^\p{L}\p{N}]+".join(words.split()[:3]) for words in wordings()})
    return rf"(?<=[.!?:])(?<!\b[vV]\.)(?<!free\ssoftware:)\s+|\n(?=[^\p{{L}}\n]*(?i:{'|'.join(starts)})\b)"


def known_sentences(docs: DataFrame) -> DataFrame:
    """``doc_id``, place ``at`` and ``sentence`` identifier of known sentences."""
    known = docs.sparkSession.createDataFrame(list(wordings().items()), "words string, sentence string")
    sentences = docs.select("doc_id", F.posexplode(F.split("text", _breaks())).alias("at", "wording"))
    # The table of known sentences is the fixed one above.
    return (sentences.select("doc_id", "at", normalised("wording").alias("words"))
                     .join(F.broadcast(known), "words").select("doc_id", "at", "sentence"))


def licences(docs: DataFrame) -> DataFrame:
    """One row per licence rule that a document meets at some place.

    Returns ``doc_id``, ``licence``, the rule's ``sentences``, and the numbers of
    the ``first_sentence`` and ``last_sentence`` in the document. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have
    no licence. Rows with the same ``doc_id`` count as one document.
    """
    found = known_sentences(docs).distinct().groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "sentence"))).alias("found"))
    rules = F.array(*[F.struct(F.lit(licence).alias("licence"), F.array(*map(F.lit, sentences)).alias("sentences"))
                      for licence, sentences in RULES])
    matched = found.select("doc_id", "found", F.posexplode("found").alias("i", "_")).select(
        "doc_id", "found", "i", F.explode(rules).alias("rule"))
    run = F.slice("found", F.col("i") + 1, F.size("rule.sentences"))
    return (matched.withColumn("run", run).where(F.col("run.sentence") == F.col("rule.sentences"))
                   .select("doc_id", "rule.licence", F.array_join("rule.sentences", " ").alias("sentences"),
                           F.col("run")[0]["at"].alias("first_sentence"),
                           F.element_at("run", -1)["at"].alias("last_sentence")))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences in the whole ``documents`` table."""
    return licences(read_table(spark, root, "documents"))
