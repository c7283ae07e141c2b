"""Licence notices in documents, recognised sentence by sentence.

Covered are MIT, Apache 2.0, BSD, ISC, GPL 2.0 and 3.0, LGPL 2.1 and 3.0, AGPL 3.0,
MPL 2.0, CC BY, BY-SA and BY-NC 4.0, CC0 1.0, the Unlicense, and "all rights
reserved". Other licences are not found.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import read_table

#: Licence, what it allows, and notices that state it. All sentences of a notice must occur in their order.
NOTICES = (
    ("MIT", "permissive", "Released under the MIT License."),
    ("MIT", "permissive", "Licensed under the MIT License."),
    ("MIT", "permissive", "This project is licensed under the MIT License."),
    ("MIT", "permissive", "SPDX-License-Identifier: MIT"),
    ("MIT", "permissive",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
     "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
     "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
     "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
     "of the Software."),
    ("Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "permissive", "SPDX-License-Identifier: Apache-2.0"),
    ("Apache-2.0", "permissive",
     "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
     "with the License. You may obtain a copy of the License at"),
    ("BSD", "permissive",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
     "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
     "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
     "provided with the distribution."),
    ("GPL-3.0", "share-alike", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "share-alike", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-3.0", "share-alike", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("GPL-3.0", "share-alike",
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
     "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
     "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
     "General Public License for more details."),
    ("CC-BY-4.0", "permissive", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "permissive",
     "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "share-alike", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "share-alike",
     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "non-commercial", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "non-commercial",
     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("GPL-2.0", "share-alike", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "share-alike", "SPDX-License-Identifier: GPL-2.0-only"),
    ("GPL-2.0", "share-alike", "SPDX-License-Identifier: GPL-2.0-or-later"),
    ("GPL-2.0", "share-alike",
     "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
     "option) any later version."),
    ("LGPL-2.1", "share-alike", "SPDX-License-Identifier: LGPL-2.1-only"),
    ("LGPL-2.1", "share-alike", "SPDX-License-Identifier: LGPL-2.1-or-later"),
    ("LGPL-2.1", "share-alike",
     "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
     "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
     "your option) any later version."),
    ("LGPL-3.0", "share-alike", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "share-alike", "SPDX-License-Identifier: LGPL-3.0-only"),
    ("LGPL-3.0", "share-alike", "SPDX-License-Identifier: LGPL-3.0-or-later"),
    ("AGPL-3.0", "share-alike", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "share-alike", "SPDX-License-Identifier: AGPL-3.0-only"),
    ("AGPL-3.0", "share-alike", "SPDX-License-Identifier: AGPL-3.0-or-later"),
    ("AGPL-3.0", "share-alike",
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
     "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
     "your option) any later version."),
    ("MPL-2.0", "share-alike", "SPDX-License-Identifier: MPL-2.0"),
    ("MPL-2.0", "share-alike", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "permissive", "Licensed under the ISC License."),
    ("ISC", "permissive", "SPDX-License-Identifier: ISC"),
    ("ISC", "permissive",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "permissive", "Licensed under CC0 1.0."),
    ("CC0-1.0", "permissive", "SPDX-License-Identifier: CC0-1.0"),
    ("CC0-1.0", "permissive",
     "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
     "work."),
    ("Unlicense", "permissive", "SPDX-License-Identifier: Unlicense"),
    ("Unlicense", "permissive", "This is free and unencumbered software released into the public domain."),
    ("reserved", "none", "All rights reserved."),
)

#: Every notice has one of these, so texts without them need no further look.
SIGNAL_WORDS = ("licen", "permi", "copyright", "redistribut", "warrant", "rights", "public domain")
SENTENCE_END = r"[.!?:;]+(?=\s|$)"
BLANK_LINE = r"\n\s*\n"
OTHER = r"[^a-z0-9\n]+"


def known_sentences(text: str) -> list[str]:
    """Sentences of a notice in their normal form: lower case, words and numbers apart by one space."""
    parts = re.sub(OTHER, " ", re.sub(SENTENCE_END, "\n", text.lower())).split("\n")
    return [p.strip() for p in parts if p.strip()]


def _sentences(text: Column) -> Column:
    """The same for a column, with whatever newlines the text still has as further ends."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), SENTENCE_END, "\n"), OTHER, " ")
    return F.transform(F.split(plain, "\n"), lambda s: F.trim(s))


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licenses`` (names, sorted) and ``terms`` (what they allow, sorted) to every document.

    Known sentences are replaced by their numbers, all others dropped; a licence
    is found if the numbers of one of its notices occur in their order. Lines
    are read both as sentences of their own and as parts of wrapped paragraphs.
    Letter case and punctuation are ignored.

    Null and empty texts, and texts without a notice, have empty lists. Columns
    with the names of the added ones are replaced; repeated rows are all kept.
    """
    notices = [known_sentences(notice) for _, _, notice in NOTICES]
    number = {s: i for i, s in enumerate(dict.fromkeys(s for notice in notices for s in notice))}
    numbers = F.create_map(*[F.lit(x) for s, i in number.items() for x in (s, f"<{i}>")])

    def sequence(body: Column) -> Column:
        return F.array_join(F.array_compact(F.transform(_sentences(body), lambda s: F.element_at(numbers, s))), "")

    body = F.col(text)
    unwrapped = F.regexp_replace(F.regexp_replace(F.regexp_replace(body, BLANK_LINE, ". "), r"\n", " "), r"\s+", " ")
    signal = F.lower(body)
    any_signal = F.coalesce(*[F.when(signal.contains(w), True) for w in SIGNAL_WORDS], F.lit(False))
    found = F.when(any_signal, F.concat_ws("|", sequence(body), sequence(unwrapped))).otherwise("")

    own = "_sequence"
    while own in docs.columns:
        own = "_" + own

    def all_of(column: int) -> Column:
        rules = [F.when(F.col(own).rlike("[^|]*".join(f"<{number[s]}>" for s in notice)), F.lit(names[column]))
                 for names, notice in zip(NOTICES, notices)]
        return F.when(F.col(own).contains("<"), F.array_sort(F.array_distinct(F.array_compact(F.array(*rules))))
                      ).otherwise(F.array().cast("array<string>"))

    kept = docs.drop("licenses", "terms")
    return (kept.withColumn(own, found).withColumn("licenses", all_of(0)).withColumn("terms", all_of(1))
            .drop(own))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return find_licenses(read_table(spark, data_dir, "documents")).select("doc_id", "licenses", "terms")
