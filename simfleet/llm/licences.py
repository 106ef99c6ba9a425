"""Licence scan: known licence sentences, and rules over their order.

A text is brought to a plain form in which sentence ends and line ends are
marked, and searched for known licence sentences that begin and end at such
marks; what follows a comma, dash or bracket may be the text's own. The identifiers found, in text order, are matched
against rules; the rules that need most sentences come first and use theirs up,
so a whole licence text isn't also reported as its parts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from simfleet.llm.shared import read_table

#: Creative Commons licences: what the work's user has to keep to, and the words for each version.
CC_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CC_VERSIONS = {"3.0": "3.0 Unported", "4.0": "4.0 International"}

#: Known sentences by identifier. Those that begin with "Licensed under" stand for all that UNDER matches.
SENTENCES = {
    "mit-name": ("Licensed under the MIT License.", "Licensed under MIT.", "The MIT License (MIT)", "MIT License",
                 "SPDX-License-Identifier: MIT"),
    "mit-grant": ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the '
                  "Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
                  "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",),
    "mit-notice": ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",),
    "bsd-grant": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",),
    "bsd-source": ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",),
    "bsd-binary": ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
                   "materials provided with the distribution.",),
    "bsd-endorse": ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior "
                    "written permission.",),
    "bsd-name": ("Licensed under the BSD License.", "BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"),
    "bsd2-name": ("BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"),
    "apache-name": ("Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License 2.0.", "Licensed under the Apache 2.0 License.", 'Licensed under the Apache License, Version 2.0 (the "License");', "Apache License Version 2.0, January 2004",
                    'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License");', "SPDX-License-Identifier: Apache-2.0"),
    "apache-use": ("you may not use this file except in compliance with the License.",),
    "apache-copy": ("You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "You may obtain a copy of the License at"),
    "gpl3-name": ("This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only",
                  "SPDX-License-Identifier: GPL-3.0"),
    "gpl2-name": ("This work is licensed under the GNU General Public License, version 2.", "Licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0-only",
                  "SPDX-License-Identifier: GPL-2.0",
                  "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    "gpl-later": ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                  "(at your option) any later version.", "either version 3 of the License, or (at your option) any later version.", "SPDX-License-Identifier: GPL-3.0-or-later",
                  "SPDX-License-Identifier: GPL-3.0+"),
    "gpl2-later": ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or "
                   "(at your option) any later version.", "SPDX-License-Identifier: GPL-2.0-or-later", "SPDX-License-Identifier: GPL-2.0+"),
    "gpl3-text": ("GNU General Public License Version 3, 29 June 2007",),
    "gpl2-text": ("GNU General Public License Version 2, June 1991",),
    "lgpl3-later": ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                    "License, or (at your option) any later version.", "SPDX-License-Identifier: LGPL-3.0-or-later", "SPDX-License-Identifier: LGPL-3.0+"),
    "lgpl3-name": ("GNU Lesser General Public License Version 3, 29 June 2007", "Licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0-only",
                   "SPDX-License-Identifier: LGPL-3.0"),
    "lgpl21-later": ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                     "License, or (at your option) any later version.", "SPDX-License-Identifier: LGPL-2.1-or-later", "SPDX-License-Identifier: LGPL-2.1+"),
    "lgpl21-name": ("GNU Lesser General Public License Version 2.1, February 1999", "Licensed under the GNU Lesser General Public License, version 2.1.",
                    "SPDX-License-Identifier: LGPL-2.1-only", "SPDX-License-Identifier: LGPL-2.1"),
    "agpl3-later": ("you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                    "License, or (at your option) any later version.", "SPDX-License-Identifier: AGPL-3.0-or-later", "SPDX-License-Identifier: AGPL-3.0+"),
    "agpl3-name": ("GNU Affero General Public License Version 3, 19 November 2007", "Licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-only",
                   "SPDX-License-Identifier: AGPL-3.0"),
    "mpl2": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0", "Licensed under the Mozilla Public License, version 2.0.",
             "SPDX-License-Identifier: MPL-2.0"),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission "
            "notice appear in all copies.", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright "
            "notice and this permission notice appear in all copies.", "ISC License", "Licensed under the ISC License.", "SPDX-License-Identifier: ISC"),
    "unlicense": ("This is free and unencumbered software released into the public domain.", "Licensed under the Unlicense.", "SPDX-License-Identifier: Unlicense"),
    "zlib": ("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following "
             "restrictions:", "zlib License", "Licensed under the zlib License.", "SPDX-License-Identifier: Zlib"),
    "epl2": ("Eclipse Public License - v 2.0", "Licensed under the Eclipse Public License, version 2.0.", "This program and the accompanying materials are made available under the terms of the "
             "Eclipse Public License 2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
             "https://www.eclipse.org/legal/epl-2.0/", "SPDX-License-Identifier: EPL-2.0"),
    "boost": ("Boost Software License - Version 1.0 - August 17th, 2003", "Licensed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: BSL-1.0"),
    "bsd0": ("BSD Zero Clause License", "Licensed under the BSD Zero Clause License.", "SPDX-License-Identifier: 0BSD"),
    "cc0": ("Licensed under CC0 1.0.", "This work is dedicated to the public domain under a CC0 license.", "SPDX-License-Identifier: CC0-1.0"),
    "reserved": ("All rights reserved.",),
} | {f"cc-{terms}-{version}": (f"Licensed under CC {terms} {version}.", f"Licensed under a Creative Commons {words} {named} License.", f"SPDX-License-Identifier: CC-{terms}-{version}")
     for terms, words in CC_TERMS.items() for version, named in CC_VERSIONS.items()}
#: Licences by the sentences that must follow one another, the most demanding first.
RULES = (
    ("BSD-3-Clause", ("bsd-name", "bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-name", "apache-use", "apache-copy")),
    ("MIT", ("mit-name", "mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-name",)),
    ("BSD-3-Clause", ("bsd-name",)),
    ("BSD-2-Clause", ("bsd2-name",)),
    ("Apache-2.0", ("apache-name",)),
    # A whole licence text ends with the notice to put into files, which isn't a statement of its own.
    ("GPL-3.0", ("gpl3-text", "gpl-later")),
    ("GPL-2.0", ("gpl2-text", "gpl2-later")),
    ("GPL-3.0", ("gpl3-text",)),
    ("GPL-2.0", ("gpl2-text",)),
    ("GPL-3.0-or-later", ("gpl3-name", "gpl-later")),
    ("GPL-3.0-or-later", ("gpl-later",)),
    ("GPL-3.0", ("gpl3-name",)),
    ("GPL-2.0-or-later", ("gpl2-name", "gpl2-later")),
    ("GPL-2.0-or-later", ("gpl2-later",)),
    ("GPL-2.0", ("gpl2-name",)),
    ("AGPL-3.0", ("agpl3-name", "agpl3-later")),
    ("AGPL-3.0-or-later", ("agpl3-later",)),
    ("AGPL-3.0", ("agpl3-name",)),
    ("LGPL-2.1", ("lgpl21-name", "lgpl21-later")),
    ("LGPL-2.1-or-later", ("lgpl21-later",)),
    ("LGPL-2.1", ("lgpl21-name",)),
    ("LGPL-3.0-or-later", ("lgpl3-later",)),
    ("LGPL-3.0", ("lgpl3-name",)),
    ("MPL-2.0", ("mpl2",)),
    ("ISC", ("isc",)),
    ("Unlicense", ("unlicense",)),
    ("Zlib", ("zlib",)),
    ("EPL-2.0", ("epl2",)),
    ("BSL-1.0", ("boost",)),
    ("0BSD", ("bsd0",)),
    *((f"CC-{terms}-{version}", (f"cc-{terms}-{version}",)) for terms in CC_TERMS for version in CC_VERSIONS),
    ("CC0-1.0", ("cc0",)),
    ("all-rights-reserved", ("reserved",)),
)
#: Every known sentence has one of these, so a text without them needs no closer look.
SIGNS = r"(?i)licen[cs]e|copyright|rights\W+reserved|redistribut|any\W+later\W+version|public\W+domain|prior\W+written"
#: Ends that only sentences with such an end of their own go across, and those that any sentence may go across.
FULL_STOP, BREAK = r"(?<=[.!?])\s+|\n\s*\n", r"(?<=[:;])\s+|\n"
#: Where a text may go on after a known sentence: "licensed under the MIT License - see LICENSE".
GOES_ON = r"(?<=,)\s+|\s+(?=\()|\s+[-\u2013\u2014]+\s+"
#: Ways to say that something is licensed, in the plain form.
UNDER = (r"\b(?:(?:it|this|(?:this|the) (?:project|software|program|package|library|repository|file|work|(?:source )?code)) is )?"
         r"(?:licensed|released|distributed) under (?:the terms of )?")
#: What joins the licences of one SPDX tag.
SPDX_JOIN = r"\s(?:OR|AND|WITH)\s(?<=SPDX-License-Identifier:[^\n]{1,200})"

#: Who may not be named, in the marked form: each licensor puts its own name there.
HOLDER = r"(neither (?:B )?the (?:B )?name (?:B )?of )(?:(?!nor )[a-z0-9FBC]+ ){1,30}(?=nor )"


def plain(sentence: str) -> str:
    """Lower case, with one space for anything but letters and digits; a version's plus sign in words."""
    words = re.sub(r"[^a-z0-9]+", " ", re.sub(r"(?<=\d)\+", " or later", sentence.lower())).strip()
    return re.sub(UNDER, "licensed under ", words)


def marked(text: Column) -> Column:
    """The plain form with F for each full stop, B for each break and C where a sentence may go on; all other letters are small."""
    text = F.lower(F.regexp_replace(text, SPDX_JOIN, "\nSPDX-License-Identifier: "))
    for pattern, mark in ((r"(?<=\d)\+", " or later"), (FULL_STOP, " F "), (BREAK, " B "), (GOES_ON, " C "), ("[^a-z0-9FBC]+", " "),
                          (HOLDER, "$1the copyright holder "), (wrapped(UNDER), "licensed under ")):
        text = F.regexp_replace(text, pattern, mark)
    return F.concat(F.lit("B "), F.trim(text), F.lit(" B"))


def wrapped(words: str) -> str:
    """A pattern of plain words that also matches them with breaks between."""
    return words.replace(" ", "(?: [BC])*+ ")


def sentence_pattern(sentence: str) -> str:
    """Matches the marked form of a sentence, wherever its lines are broken."""
    parts = [wrapped(plain(part)) for part in re.split(FULL_STOP, sentence)]
    return "(?: [FBC])*+ ".join(p for p in parts if p)


def sentence_ids(text: Column) -> Column:
    """The identifiers of known sentences, in text order."""
    known = {plain(s): (k, s) for k, sentences in SENTENCES.items() for s in sentences}
    ids = F.create_map(*[F.lit(x) for p, (k, _) in known.items() for x in (p, k)])
    # Where one sentence begins with another, the longer one is tried first.
    patterns = "|".join(sentence_pattern(known[p][1]) for p in sorted(known, key=len, reverse=True))
    found = F.regexp_extract_all(marked(text), F.lit(f"[FB] ({patterns})(?= [FBC])"), F.lit(1))
    return F.transform(found, lambda s: F.try_element_at(ids, F.regexp_replace(s, " [FBC]", "")))


def scan_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licences, sentences) of each row of ``docs`` (doc_id, text).

    ``licences`` has the names of all rules that match, in the rules' order, each
    once; ``sentences`` the identifiers found, in text order. Both are empty for a
    null text and one without a known sentence. Sentences may be wrapped over
    lines or stand on lines of their own, also both in one text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", F.when(text.rlike(SIGNS), sentence_ids(text)).alias("sentences"))
    found = found.withColumn("sentences", F.coalesce("sentences", F.array().cast("array<string>")))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f" {'  '.join(sequence)} ").alias("steps")) for name, sequence in RULES])
    # Each rule takes its sentences out of the text before the next one looks, and puts its name in front of a line.
    start = F.concat(F.lit("\n "), F.array_join("sentences", "  "), F.lit(" "))
    done = F.aggregate(rules, start, lambda rest, rule: F.when(F.contains(rest, rule["steps"]), F.concat(
        F.substring_index(rest, "\n", 1), rule["name"], F.lit(",\n"), F.replace(F.substring_index(rest, "\n", -1), rule["steps"], F.lit("|")))).otherwise(rest))
    names = F.filter(F.split(F.substring_index(done, "\n", 1), ","), lambda name: name != "")
    licences = F.when(F.size("sentences") > 0, F.array_distinct(names)).otherwise(F.array().cast("array<string>"))
    return found.select("doc_id", licences.alias("licences"), "sentences")


def run_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licences(read_table(spark, data_dir, "documents"))
