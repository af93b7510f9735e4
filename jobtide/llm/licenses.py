"""License statements in texts, by ordered signature rules.

A rule is a regular expression over normalised words (lower case, one space
between words) with a label.  Its first word is its anchor: rules are tried
only where their anchor stands, and only in texts that hold one of the
keywords every rule contains, so almost all texts cost one keyword search.
At each place the first rule in order that matches wins.  A detection inside
another one from a rule at least as early is dropped: "licensed under the MIT
license" reports one license, not the "MIT license" within it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label, the words a name can begin with, and the name as words after normalisation.
NAMES = [
    ("agpl-3.0", "gnu affero", r"(gnu )?affero general public licen[sc]e( agpl)?( v3| version 3| 3( 0)?)?"),
    ("lgpl-2.1", "gnu lesser library", r"(gnu )?(lesser|library) general public licen[sc]e( lgpl)? (v2|version 2|2)( 1)?"),
    ("lgpl-3.0", "gnu lesser", r"(gnu )?lesser general public licen[sc]e( lgpl)?( v3| version 3| 3( 0)?)?"),
    ("gpl-2.0", "gnu general", r"(gnu )?general public licen[sc]e( gpl)? (v2|version 2|2)( 0)?( or( at your option)? any later version)?"),
    ("gpl-3.0", "gnu general", r"(gnu )?general public licen[sc]e( gpl)? (v3|version 3|3)( 0)?( or( at your option)? any later version)?"),
    ("gpl", "gnu general", r"(gnu )?general public licen[sc]e"),
    ("gfdl", "gnu free", r"(gnu )?free documentation licen[sc]e( version 1 [1-3])?"),
    ("apache-2.0", "apache", r"apache (software )?licen[sc]e( v| version)? ?2( 0)?"),
    ("apache-1.1", "apache", r"apache (software )?licen[sc]e version 1 1"),
    ("apache", "apache", r"apache (software )?licen[sc]e"),
    ("mit", "mit expat x11", r"(mit|expat|x11) licen[sc]e"),
    ("bsd-4-clause", "original 4 four", r"(original|4 clause|four clause) bsd licen[sc]e"),
    ("bsd-3-clause", "new modified revised 3 three bsd", r"(new|modified|revised|3 clause|three clause) bsd licen[sc]e|bsd 3 clause( licen[sc]e)?"),
    ("bsd-2-clause", "simplified freebsd 2 two bsd", r"(simplified|freebsd|2 clause|two clause) (bsd )?licen[sc]e|bsd 2 clause( licen[sc]e)?"),
    ("bsd", "bsd", r"bsd( style)? licen[sc]e"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e( mpl)?( v| version)? ?2( 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e( mpl)?( v| version)? ?1 1"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e( v| version)? ?2( 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e( v| version)? ?1( 0)?"),
    ("cddl", "common", r"common development and distribution licen[sc]e( cddl)?( version 1 [01])?"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("zlib", "zlib", r"zlib( libpng)? licen[sc]e"),
    ("boost", "boost", r"boost software licen[sc]e( version 1 0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e( version)? 2 0"),
    ("artistic", "artistic", r"artistic licen[sc]e"),
    ("unlicense", "unlicense unlicence", r"unlicen[sc]e"),
    ("wtfpl", "do", r"do what the f\w+ you want to public licen[sc]e"),
    ("eupl", "european", r"european union public licen[sc]e( v| version)?( 1 [0-2])?"),
    ("odbl", "open", r"open database licen[sc]e( odbl)?( v1 0)?"),
    ("ofl", "sil", r"sil open font licen[sc]e( version 1 1)?"),
    ("cc-by-nc-nd", "creative cc", r"(creative commons|cc) (by nc nd|attribution non ?commercial no ?deriv\w+)( [1-4] [05])?( licen[sc]e)?"),
    ("cc-by-nc-sa", "creative cc", r"(creative commons|cc) (by nc sa|attribution non ?commercial share ?alike)( [1-4] [05])?( licen[sc]e)?"),
    ("cc-by-nc", "creative cc", r"(creative commons|cc) (by nc|attribution non ?commercial)( [1-4] [05])?( licen[sc]e)?"),
    ("cc-by-nd", "creative cc", r"(creative commons|cc) (by nd|attribution no ?deriv\w+)( [1-4] [05])?( licen[sc]e)?"),
    ("cc-by-sa", "creative cc", r"(creative commons|cc) (by sa|attribution share ?alike)( [1-4] [05])?( licen[sc]e)?"),
    ("cc-by", "creative cc", r"(creative commons|cc) (by|attribution)( [1-4] [05])?( licen[sc]e)?"),
    ("cc0", "creative cc cc0", r"(creative commons|cc) (zero|0)( 1 0)?( licen[sc]e)?|cc0( 1 0)?( licen[sc]e)?"),
]
# Short names, with or without a version.
SHORT = [
    ("agpl-3.0", "gnu agpl agplv3 agpl3", r"(gnu )?agpl ?(v|version)? ?3( 0)?( only| or later)?"),
    ("agpl-3.0", "gnu agpl", r"(gnu )?agpl"),
    ("lgpl-2.1", "gnu lgpl lgplv2 lgpl2", r"(gnu )?lgpl ?(v|version)? ?2( [01])?( only| or later)?"),
    ("lgpl-3.0", "gnu lgpl lgplv3 lgpl3", r"(gnu )?lgpl ?(v|version)? ?3( 0)?( only| or later)?"),
    ("lgpl", "gnu lgpl", r"(gnu )?lgpl"),
    ("gpl-2.0", "gnu gpl gplv2 gpl2", r"(gnu )?gpl ?(v|version)? ?2( 0)?( only| or later)?"),
    ("gpl-3.0", "gnu gpl gplv3 gpl3", r"(gnu )?gpl ?(v|version)? ?3( 0)?( only| or later)?"),
    ("gpl", "gnu gpl", r"(gnu )?gpl"),
    ("apache-2.0", "apache apachev2 apache2", r"apache ?(v|version)? ?2( 0)?"),
    ("mpl-2.0", "mpl mplv2 mpl2", r"mpl ?(v|version)? ?2( 0)?"),
    ("mpl-1.1", "mpl mplv1", r"mpl ?(v|version)? ?1 1"),
    ("epl-2.0", "epl eplv2", r"epl ?(v|version)? ?2( 0)?"),
    ("epl-1.0", "epl eplv1", r"epl ?(v|version)? ?1( 0)?"),
    ("cddl", "cddl", r"cddl( 1 [01])?"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("mit", "mit", r"mit licen[sc]ed"),
    ("apache", "apache", r"apache licen[sc]ed"),
    ("bsd", "bsd", r"bsd licen[sc]ed"),
    ("isc", "isc", r"isc licen[sc]ed"),
    # The second of two to choose from, as in "Apache-2.0 OR MIT".
    ("mit", "0", r"0 or mit"),
]
# Words that name a license only after a grant.
BARE = [("mit", r"mit(?! press)"), ("apache", "apache"), ("bsd", "bsd"), ("isc", "isc"), ("zlib", "zlib")]
# Identifiers that can follow "SPDX-License-Identifier:" besides the short names.
IDENTIFIERS = [
    ("mit", "mit"), ("apache-1.1", "apache 1 1"), ("bsd-2-clause", "bsd 2 clause"), ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-4-clause", "bsd 4 clause"), ("0bsd", "0bsd"), ("isc", "isc"), ("zlib", "zlib"), ("boost", "bsl 1 0"),
    ("artistic-2.0", "artistic 2 0"), ("artistic", "artistic 1 0"), ("unlicense", "unlicense"),
    ("eupl", "eupl 1 [0-2]"), ("odbl", "odbl 1 0"), ("ofl", "ofl 1 [01]"), ("gfdl", "gfdl 1 [1-3]( only| or later)?"),
    ("cc0", "cc0 1 0"), ("cc-by-nc-nd", "cc by nc nd [1-4] [05]"), ("cc-by-nc-sa", "cc by nc sa [1-4] [05]"),
    ("cc-by-nc", "cc by nc [1-4] [05]"), ("cc-by-nd", "cc by nd [1-4] [05]"), ("cc-by-sa", "cc by sa [1-4] [05]"),
    ("cc-by", "cc by [1-4] [05]"),
]
# How a text grants a license, with its anchor; {} is the license's name.
GRANTS = [
    ("licensed", r"licensed (to you )?(only )?(under|according to) (the )?(terms of )?(the )?{}"),
    ("released", r"released (only )?under (the )?(terms of )?(the )?{}"),
    ("distributed", r"distributed (only )?under (the )?(terms of )?(the )?{}"),
    ("available", r"available (only )?under (the )?(terms of )?(the )?{}"),
    ("published", r"published under (the )?(terms of )?(the )?{}"),
    ("covered", r"covered by (the )?(terms of )?(the )?{}"),
    ("subject", r"subject to (the )?(terms of )?(the )?{}"),
]
# Statements that name no license: label, anchor and expression.
STATEMENTS = [
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    # Opening and closing sentences of license texts.
    ("boost", "permission", r"permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy"),
    ("mit", "provided", r"provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability"),
    ("bsd", "provided", r"provided by the copyright holders? and contributors as is"),
    ("bsd-3-clause", "neither", r"neither the names? of( \S+){1,16} may be used to endorse or promote products"),
    ("isc", "disclaims", r"disclaims all warranties with regard to this software"),
    ("apache-2.0", "except", r"except in compliance with the licen[sc]e"),
    ("apache-2.0", "distributed", r"distributed on an as is basis without warranties or conditions of any kind"),
    ("gpl", "everyone", r"everyone is permitted to copy and distribute verbatim copies of this licen[sc]e document"),
    ("unlicense", "free", r"free and unencumbered software released into the public domain"),
    ("zlib", "held", r"held liable for any damages arising from the use of this software"),
    ("zlib", "notice", r"notice may not be removed or altered from any source distribution"),
    ("public-domain", "public", r"public domain (work|software|dedication)"),
    ("public-domain", "dedicated", r"dedicated to the public domain"),
    ("reserved", "all", r"all rights reserved"),
    ("copyright", "copyright", r"copyright (c )?(19|20)\d\d( (19|20)\d\d)*( by)?( \w+)?"),
    ("proprietary", "proprietary", r"proprietary and confidential"),
]
# Every rule's expression contains one of these.
KEYWORDS = ["licen", "cc by", "cc 0", "cc0", "cc zero", "creative commons", "bsd 2", "bsd 3", "permission",
            "redistribution", "public domain", "rights reserved", "copyright", "proprietary", "gpl", "apache", "mpl 1",
            "mpl 2", "mpl v", "mplv", "mpl2", "epl 1", "epl 2", "epl v", "eplv", "cddl", "wtfpl", "0 or mit",
            "warranty of any kind", "endorse or promote", "disclaims all", "conditions of any kind", "held liable",
            "altered from any source",
            *[f"{before} {name}" for before in ("under", "the", "terms of") for name in ("mit", "bsd", "isc", "zlib")]]
# No detection is longer than this many words.
REACH = 32


def rules() -> list[tuple[list[str], str, str]]:
    """``(anchors, label, expression)`` in order: identifiers, grants, statements, then names by themselves."""
    names = [(label, name) for label, _, name in NAMES + SHORT[:-1]]
    found = [(["spdx"], label, f"spdx licen[sc]e identifier ({name})")
             for label, name in [(label, name) for label, _, name in SHORT[:-1]] + IDENTIFIERS]
    found += [([anchor], label, text.format(f"({name})")) for anchor, text in GRANTS for label, name in names]
    found += [([anchor], label, text.format(f"({name})")) for anchor, text in GRANTS if "under" in text
              for label, name in BARE]
    found += [([anchor], label, text) for label, anchor, text in STATEMENTS]
    found += [(anchors.split(), label, name) for label, anchors, name in NAMES + SHORT]
    return [(anchors, label, f"^(?:{text})(?= |$)") for anchors, label, text in found]


def rules_by_anchor() -> dict[str, list[Column]]:
    """For each anchor its rules in order, as structs of order, label and expression."""
    known = {}
    for order, (anchors, label, text) in enumerate(rules()):
        for word in anchors:
            known.setdefault(word, []).append(
                F.struct(F.lit(order).alias("order"), F.lit(label).alias("label"), F.lit(text).alias("text"))
            )
    return known


def find_licenses(docs: DataFrame, phrases: dict[str, str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, places, hits`` for every row of ``docs``.

    ``places`` are all places where one of ``phrases`` (words to label)
    stands, as ``first`` word and ``label``; these are never suppressed.
    ``hits`` are the detections of the rules as ``first``, ``last``, ``order``
    and ``label``.  Words are counted from 0.  A null or empty text has
    neither words nor hits.
    """
    by_anchor = rules_by_anchor()
    anchors = sorted({*by_anchor, *(phrase.split()[0] for phrase in phrases)})
    rule_map = F.map_from_entries(F.array(*[F.struct(F.lit(word), F.array(*own)) for word, own in by_anchor.items()]))
    # Step by step, so that no expression is computed twice.
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(docs[text], F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    rows = docs.select(docs[key].alias("key"), plain.alias("plain"))
    gate = F.lit(False)
    for keyword in [*KEYWORDS, *phrases]:
        gate = gate | F.col("plain").contains(keyword)
    spaces = F.octet_length("plain") - F.octet_length(F.replace("plain", F.lit(" "), F.lit("")))
    rows = rows.select(
        "key", F.when(F.col("plain") == "", 0).otherwise(spaces + 1).cast("bigint").alias("n_words"),
        F.when(gate, F.split("plain", " ")).otherwise(F.array().cast("array<string>")).alias("words"),
    )
    starts = F.filter(F.transform("words", lambda word, i: F.struct(i.alias("first"), word.alias("word"))),
                      lambda at: at["word"].isin(anchors))
    rows = rows.select("key", "n_words", F.transform(starts, lambda at: F.struct(
        at["first"].alias("first"), at["word"].alias("word"),
        F.array_join(F.slice("words", at["first"] + 1, REACH), " ").alias("said"),
    )).alias("starts"))
    label = F.create_map(*[F.lit(part) for item in phrases.items() for part in item])
    phrase = F.lit("^(" + "|".join(sorted(phrases, key=len, reverse=True)) + ")(?= |$)")
    places = F.filter(F.transform("starts", lambda at: F.struct(
        at["first"].alias("first"), F.try_element_at(label, F.regexp_substr(at["said"], phrase)).alias("label")
    )), lambda at: at["label"].isNotNull())
    matched = F.transform("starts", lambda at: F.struct(at["first"].alias("first"), F.get(F.filter(
        F.transform(F.coalesce(F.try_element_at(rule_map, at["word"]), F.array().cast(
            "array<struct<order:int,label:string,text:string>>")), lambda rule: F.struct(
            rule["order"].alias("order"), rule["label"].alias("label"),
            F.regexp_substr(at["said"], rule["text"]).alias("said"))),
        lambda rule: rule["said"].isNotNull()), F.lit(0)).alias("rule")))
    hits = F.transform(F.filter(matched, lambda at: at["rule"].isNotNull()), lambda at: F.struct(
        at["first"].alias("first"), (at["first"] + F.size(F.split(at["rule"]["said"], " ")) - 1).alias("last"),
        at["rule"]["order"].alias("order"), at["rule"]["label"].alias("label"),
    ))
    rows = rows.select("key", "n_words", places.alias("places"), hits.alias("hits"))
    # One hit at most starts at each word, so whatever contains a hit is among the REACH before it.
    kept = F.filter("hits", lambda hit, i: ~F.exists(
        F.slice("hits", F.greatest(i - REACH, F.lit(0)) + 1, F.least(i, F.lit(REACH))),
        lambda other: (other["last"] >= hit["last"]) & (other["order"] <= hit["order"]),
    ))
    return rows.select(F.col("key").alias(key), "n_words", "places", kept.alias("hits"))
