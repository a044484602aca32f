"""Licence scan: known sentences become identifiers, and rules match their order.

A text is cut into sentences after its case, line breaks and comment signs are
evened out; a blank line ends a sentence too. Known licence sentences become their
identifiers, alone or after an opening such as "This software is", and ordered rules turn runs of identifiers into licence names; an earlier rule
takes its identifiers before a later one sees them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

#: Identifier of each known sentence, in normal form: lower case, single spaces, no commas, quotes or brackets.
SENTENCES = {
    "released under the mit license": "MitRef",
    "licensed under the mit license": "MitRef",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction including without limitation the"
    " rights to use copy modify merge publish distribute sublicense and/or sell copies of the software and to permit"
    " persons to whom the software is furnished to do so subject to the following conditions": "MitGrant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of"
    " the software": "MitNotice",
    "licensed under the apache license version 2.0": "Apache2Ref",
    "licensed under the apache license version 2.0 the license": "Apache2Ref",
    "you may not use this file except in compliance with the license": "Apache2Comply",
    "this work is licensed under the gnu general public license version 3": "Gpl3Ref",
    "this program is free software": "FreeSoftware",
    "you can redistribute it and/or modify it under the terms of the gnu general public license as published by the"
    " free software foundation": "GplTerms",
    "either version 2 of the license or at your option any later version": "Version2Later",
    "either version 3 of the license or at your option any later version": "Version3Later",
    "licensed under cc by-nc 4.0": "CcByNc4Ref",
    "licensed under cc by 4.0": "CcBy4Ref",
    "licensed under cc by-sa 4.0": "CcBySa4Ref",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met": "BsdGrant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following"
    " disclaimer": "BsdSource",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following"
    " disclaimer in the documentation and/or other materials provided with the distribution": "BsdBinary",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without"
    " specific prior written permission": "BsdEndorse",
    "permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby granted"
    " provided that the above copyright notice and this permission notice appear in all copies": "IscGrant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"
    " provided that the above copyright notice and this permission notice appear in all copies": "IscGrant",
    "this source code form is subject to the terms of the mozilla public license v": "Mpl2Ref",
    "this source code form is subject to the terms of the mozilla public license v 2.0": "Mpl2Ref",
    "this source code form is subject to the terms of the mozilla public license version 2.0": "Mpl2Ref",
    "this library is free software": "FreeSoftware",
    "you can redistribute it and/or modify it under the terms of the gnu lesser general public license as published by"
    " the free software foundation": "LgplTerms",
    "you can redistribute it and/or modify it under the terms of the gnu affero general public license as published by"
    " the free software foundation": "AgplTerms",
    "either version 2.1 of the license or at your option any later version": "Version21Later",
    "you can redistribute it and/or modify it under the terms of the gnu general public license version 2 as published"
    " by the free software foundation": "Gpl2OnlyTerms",
    "you can redistribute it and/or modify it under the terms of the gnu general public license as published by the"
    " free software foundation version 2": "Gpl2OnlyTerms",
    "version 2 of the license": "Version2Only",
    "version 2.1 of the license": "Version21Only",
    "version 3 of the license": "Version3Only",
}

#: Licence of each run of identifiers; earlier rules go first.
RULES = (
    ("MIT", ("MitGrant", "MitNotice")),
    ("BSD-3-Clause", ("BsdGrant", "BsdSource", "BsdBinary", "BsdEndorse")),
    ("BSD-2-Clause", ("BsdGrant", "BsdSource", "BsdBinary")),
    ("GPL-3.0-or-later", ("FreeSoftware", "GplTerms", "Version3Later")),
    ("GPL-2.0-or-later", ("FreeSoftware", "GplTerms", "Version2Later")),
    ("GPL-2.0-only", ("FreeSoftware", "GplTerms", "Version2Only")),
    ("GPL-2.0-only", ("FreeSoftware", "Gpl2OnlyTerms")),
    ("GPL-3.0-only", ("FreeSoftware", "GplTerms", "Version3Only")),
    ("LGPL-2.1-only", ("FreeSoftware", "LgplTerms", "Version21Only")),
    ("LGPL-3.0-only", ("FreeSoftware", "LgplTerms", "Version3Only")),
    ("AGPL-3.0-only", ("FreeSoftware", "AgplTerms", "Version3Only")),
    ("LGPL-3.0-or-later", ("FreeSoftware", "LgplTerms", "Version3Later")),
    ("LGPL-2.1-or-later", ("FreeSoftware", "LgplTerms", "Version21Later")),
    ("AGPL-3.0-or-later", ("FreeSoftware", "AgplTerms", "Version3Later")),
    ("ISC", ("IscGrant",)),
    ("MPL-2.0", ("Mpl2Ref",)),
    ("Apache-2.0", ("Apache2Ref", "Apache2Comply")),
    ("Apache-2.0", ("Apache2Ref",)),
    ("MIT", ("MitRef",)),
    ("GPL-3.0", ("Gpl3Ref",)),
    ("CC-BY-NC-4.0", ("CcByNc4Ref",)),
    ("CC-BY-4.0", ("CcBy4Ref",)),
    ("CC-BY-SA-4.0", ("CcBySa4Ref",)),
)

#: Every known sentence holds one of these, so other texts need no cutting.
MARKERS = "(?i)licen|permission|free software|redistribut"


#: What may stand before a known sentence: nothing, who or what is licensed, a copyright line, or the holder that a BSD notice names.
OPENING = r"^(?:(?:(?!(?:not|never|no|if|whether|unless) )\S+ ){1,6}(?:is|are) |copyright .*|neither .*)?$"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order."""
    paragraphs = F.regexp_replace(F.lower(text), r"\n[^\p{L}\p{N}\n]*\n", " . ")
    plain = F.regexp_replace(paragraphs, r"[^\p{L}\p{N}.;:!?/-]+|(?<!\S)[/-]+(?!\S)", " ")
    plain = F.regexp_replace(plain, r"\s+", " ")
    sentences = F.transform(F.split(plain, r"\s?[.;:!?]+(?:\s|$)"), lambda s: F.trim(s))

    def says(sentence: Column, known: str) -> Column:
        return sentence.endswith(known) & F.substring(sentence, F.lit(1), F.length(sentence) - len(known)).rlike(OPENING)

    def identify(sentence: Column) -> Column:
        known = sorted(SENTENCES, key=len, reverse=True)
        cases = F.when(says(sentence, known[0]), F.lit(SENTENCES[known[0]]))
        return reduce(lambda c, s: c.when(says(sentence, s), F.lit(SENTENCES[s])), known[1:], cases)

    likely = F.filter(sentences, lambda s: s.rlike(MARKERS) | s.endswith("any later version"))
    return F.filter(F.transform(likely, identify), lambda x: x.isNotNull())


def match_rules(ids: Column) -> Column:
    """Licences whose rules match the identifier sequence, in the order of the text."""
    line = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    for licence, run in RULES:
        line = F.regexp_replace(line, " " + "  ".join(run) + " ", f" ={licence} ")
    return F.array_distinct(F.regexp_extract_all(line, F.lit(" =(\\S+) "), 1))


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licence_sentences`` (identifiers in order) and ``licences`` (names) to every row.

    Both are empty arrays for a null or empty text and for a text without known
    sentences. A known sentence outside every rule stays in ``licence_sentences``
    alone. Rows are judged one by one, so repeated rows stay as they are.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    empty = F.array().cast("array<string>")
    found = docs.withColumn("licence_sentences", F.when(body.rlike(MARKERS), sentence_ids(body)).otherwise(empty))
    return found.withColumn("licences", F.when(F.size("licence_sentences") > 0, match_rules(F.col("licence_sentences")))
                            .otherwise(empty))
