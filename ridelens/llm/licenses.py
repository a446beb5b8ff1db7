"""License detection with ordered signature rules.

Every rule is a regular expression over a text's words, with a keyword, a label, a
priority and a score. Documents without any word that a rule needs are left at once. In the others,
each license word opens a window of neighbouring words; only rules whose keyword occurs in
the window are tried. A detection inside a longer or equal one of at least the same
priority is suppressed. Each match holds the word that opened its window, so overlapping
detections always meet in one window, and long documents cost time in proportion to their
length.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.llm.text import ascii_lower, let, whole_text

# Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Statements that do not say "license". Their keywords open windows too.
UNNAMED_RULES = [
    ("all-rights-reserved", "reserved", r"\ball rights (?:are )?reserved\b", 1, 0.5),
    ("boost", "hereby", r"\bpermission is hereby granted free of charge to any person or organization\b", 3, 0.9),
    ("mit", "hereby", r"\bpermission is hereby granted free of charge\b(?: to any person obtaining a copy)?", 2, 0.85),
    ("isc", "hereby", r"\bdistribute this software(?: \S+){0,3}? for any purpose with or without fee is hereby granted\b", 2, 0.85),
    ("bsd", "redistribution", r"\bredistribution and use in source and binary forms\b(?: with or without modification)?", 2, 0.85),
    ("zlib", "implied", r"\bprovided as is without any express or implied warranty\b", 2, 0.7),
    ("unlicense", "unencumbered", r"\bfree and unencumbered software\b(?: released into the public domain)?", 2, 0.85),
]
UNNAMED_WORDS = sorted({keyword for _, keyword, *_ in UNNAMED_RULES})

# A match holds one of these words; each opens a window, in which it carries a mark.
ANCHORS = [
    "license", "licence", "licensed", "licenced", "licenses", "licences", "unlicense", "spdx", "copyleft", "gpl", "lgpl", "agpl",
    *[f"{name}{v}{n}" for name in ("gpl", "lgpl", "agpl") for v in ("", "v") for n in (1, 2, 3)],
    *UNNAMED_WORDS,
]
MARK = "@"
GATE = "(?i)licen[cs]|spdx|copyleft|gpl|" + "|".join(UNNAMED_WORDS)

# Label, keyword, name as a pattern over words, and identifier as written in license tags. The
# keyword stands in every form of the name; where they share none it is empty.
LICENSES = [
    ("mit", "", "mit|expat", "mit"),
    ("apache", "apache", "apache(?: software)?", "apache"),
    ("gpl", "general", "(?:gnu )?general public", "gpl"),
    ("lgpl", "lesser", "(?:gnu )?(?:lesser|library) general public", "lgpl"),
    ("agpl", "affero", "(?:gnu )?affero general public", "agpl"),
    ("fdl", "documentation", "(?:gnu )?free documentation", "gfdl"),
    ("bsd", "bsd", "(?:(?:two|three|four|[234]) clause |new |revised |simplified |modified |original )?bsd(?: [0234] clause)?", "bsd"),
    ("mpl", "mozilla", "mozilla public", "mpl"),
    ("epl", "eclipse", "eclipse public", "epl"),
    ("edl", "distribution", "eclipse distribution", "edl"),
    ("cddl", "common", "common development and distribution", "cddl"),
    ("cpl", "common", "common public", "cpl"),
    ("eupl", "european", "european union public", "eupl"),
    ("isc", "isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?", "zlib"),
    ("boost", "boost", "boost(?: software)?", "bsl"),
    ("artistic", "artistic", "(?:perl )?artistic", "artistic"),
    ("unlicense", "unlicense", "unlicense", "unlicense"),
    ("wtfpl", "want", "do what the fuck you want to public", "wtfpl"),
    ("cc0", "", "cc0|creative commons zero", "cc0"),
    ("cc-by", "attribution", "(?:creative commons )?attribution(?: [1-4] [05])?(?: international| unported)?", "cc by"),
    ("cc-by-sa", "share", "(?:creative commons )?attribution (?:sharealike|share alike)", "cc by sa"),
    ("cc-by-nc", "commercial", "(?:creative commons )?attribution (?:noncommercial|non commercial)", "cc by nc"),
    ("cc-by-nd", "deriv", "(?:creative commons )?attribution (?:noderivatives|no derivatives|noderivs)", "cc by nd"),
    ("odbl", "database", "open (?:data commons open )?database", "odbl"),
    ("ofl", "font", "(?:sil )?open font", "ofl"),
    ("psf", "python", "python(?: software foundation)?", "psf"),
    ("php", "php", "php", "php"),
    ("ruby", "ruby", "ruby", "ruby"),
    ("postgresql", "postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl", "openssl"),
    ("ms-pl", "microsoft", "microsoft public", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal", "ms rl"),
    ("ncsa", "illinois", "university of illinois(?: ncsa)?(?: open source)?", "ncsa"),
    ("w3c", "w3c", "w3c(?: software)?", "w3c"),
    ("osl", "open", "open software", "osl"),
    ("afl", "academic", "academic free", "afl"),
    ("proprietary", "", "proprietary|commercial|end user", "proprietary"),
]

NAME_END = r" licen[cs]es?\b"
VERSION = r"(?: (?:version |v)?[0-9]+(?: [0-9]+)?\b)?"

# Each statement form with its priority and score; NAME and ID stand for a license's own.
FORMS = [
    (r"\bspdx license identifier ID\b(?: [0-9]+)*(?: only| or later)?", 4, 1.0),
    (r"\b(?:licensed|released|distributed|published|available|provided|covered|free)(?: \S+){0,3}? under (?:the )?"
     r"(?:terms (?:of|and conditions of) )?(?:the )?NAME" + NAME_END + VERSION, 3, 0.95),
    (r"\blicensed under (?:the )?ID\b" + VERSION, 3, 0.9),
    (r"\bpermission is granted(?: \S+){0,6}? under (?:the )?(?:terms of )?(?:the )?NAME" + NAME_END + VERSION, 3, 0.9),
    (r"\bsubject to (?:the )?(?:terms of )?(?:the )?NAME" + NAME_END + VERSION, 2, 0.85),
    (r"\blicense ID\b" + VERSION, 2, 0.8),
    (r"\bNAME" + NAME_END + VERSION, 1, 0.75),
]

# Statements that name no license of the table above.
OTHER_RULES = [
    ("gpl", "gpl", r"\bgpl\b(?: v?[0-9])?", 1, 0.6),
    ("lgpl", "lgpl", r"\blgpl\b(?: v?[0-9])?", 1, 0.6),
    ("agpl", "agpl", r"\bagpl\b(?: v?[0-9])?", 1, 0.6),
    ("gpl", "gpl", r"\bgplv?[1-3]\b(?: [0-9]\b)?", 1, 0.6),
    ("lgpl", "lgpl", r"\blgplv?[1-3]\b(?: [0-9]\b)?", 1, 0.6),
    ("agpl", "agpl", r"\bagplv?[1-3]\b(?: [0-9]\b)?", 1, 0.6),
    ("unlicense", "unlicense", r"\bunlicense\b", 1, 0.6),
    ("copyleft", "copyleft", r"\bcopyleft\b", 1, 0.4),
    ("dual-licensed", "dual", r"\bdual licensed\b", 1, 0.5),
    ("unspecified", "see", r"\bsee (?:the )?license\b(?: file)?", 0, 0.3),
]

# Phrases that always count, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
BASE_SCORE = 0.75


def rules() -> list[tuple[str, str, str, int, float]]:
    """``(label, keyword, pattern, priority, score)`` of every rule, most telling form first."""
    made = [
        # A tag names the identifier, which need not hold the name's keyword.
        (label, tag.split()[0] if "ID" in form else keyword,
         form.replace("NAME", f"(?:{name})").replace("ID", tag), priority, score)
        for form, priority, score in FORMS
        for label, keyword, name, tag in LICENSES
    ]
    return made + OTHER_RULES + UNNAMED_RULES


def most_words(pattern: str) -> int:
    """A bound on the words that a pattern over words can match."""
    # Every word but the first has a space before it; some groups of one word repeat.
    repeats = re.findall(r"\{0,(\d+)\}", pattern)
    return 1 + pattern.count(" ") + sum(int(n) - 1 for n in repeats)


def around_mark(pattern: str) -> str:
    """The pattern, matching only where it covers the window's marked word."""
    anchor = r"licen\[cs\]es\?|licensed|license|unlicense|spdx|copyleft|[la]?gpl(?:v\?\[1-3\])?|" + "|".join(UNNAMED_WORDS)
    marks_allowed = re.sub(rf"({anchor})(\\b)?", rf"\1\2{MARK}?", pattern)
    return f"(?=[^{MARK}]*{MARK})(?:{marks_allowed})(?<={MARK}[^{MARK}]{{0,100000}})"


def word_array(text: Column) -> Column:
    """Lower-case words (A-Z only) between ASCII characters that are no digit or letter."""
    return F.array_remove(F.split(ascii_lower(whole_text(text)), SEPARATORS), "")


def phrase_places(words: Column) -> Column:
    """``first, label`` wherever a base phrase's words stand consecutively, in order."""

    def places(phrase: str, label: str) -> Column:
        def here(i: Column) -> Column:
            same = F.lit(True)
            for k, part in enumerate(phrase.split()):
                same = same & F.coalesce(F.get(words, i + k) == part, F.lit(False))
            return same

        starts = F.filter(F.sequence(F.lit(0), F.size(words)), here)
        return F.transform(starts, lambda i: F.struct(i.cast("long").alias("first"), F.lit(label).alias("label")))

    return F.array_sort(F.concat(*[places(phrase, label) for phrase, label in BASE_PHRASES.items()]))


def n_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, " ", ""))


def detections(words: Column) -> Column:
    """Surviving rule matches: ``first, last, label, priority, score, rule``, in order.

    ``first`` and ``last`` are word positions from 0; ``rule`` is the rule's place in
    ``rules()``.
    """
    # No rule covers more words before or after a license word.
    reach = max(most_words(pattern) for _, _, pattern, _, _ in rules()) - 1
    table = F.array(
        *[
            F.struct(
                F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(around_mark(pattern)).alias("pattern"),
                F.lit(priority).alias("priority"), F.lit(float(score)).alias("score"), F.lit(k).alias("rule"),
            )
            for k, (label, keyword, pattern, priority, score) in enumerate(rules())
        ]
    )

    def in_window(anchor: Column) -> Column:
        start = F.greatest(anchor - reach, F.lit(0))
        near = F.transform(
            F.slice(words, start + 1, anchor - start + reach + 1),
            lambda w, i: F.when(i == anchor - start, F.concat(w, F.lit(MARK))).otherwise(w),
        )

        def hits(window: Column) -> Column:
            tried = F.filter(table, lambda r: F.contains(window, r["keyword"]))
            found = F.transform(
                F.filter(tried, lambda r: F.regexp_instr(window, r["pattern"]) > 0),
                lambda r: F.struct(
                    (start + n_spaces(F.substring(window, F.lit(1), F.regexp_instr(window, r["pattern"]) - 1))).alias("first"),
                    n_spaces(F.regexp_substr(window, r["pattern"])).alias("more"),
                    r.alias("r"),
                ),
            )
            spans = F.transform(
                found,
                lambda x: F.struct(
                    x["first"].cast("long").alias("first"), (x["first"] + x["more"]).cast("long").alias("last"),
                    *[x["r"][c].alias(c) for c in ("label", "priority", "score", "rule")],
                ),
            )
            return let(spans, unsuppressed)

        return let(F.concat_ws(" ", near), hits)

    anchors = F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: F.get(words, i).isin(ANCHORS))
    return F.array_sort(F.array_distinct(F.flatten(F.transform(anchors, in_window))))


def unsuppressed(spans: Column) -> Column:
    """Detections that no other one contains with a higher priority, or as high and before it.

    Among equal priorities the longer detection wins, then the earlier rule.
    """

    def beats(b: Column, a: Column) -> Column:
        contains = (b["first"] <= a["first"]) & (b["last"] >= a["last"])
        longer = b["last"] - b["first"] > a["last"] - a["first"]
        same_length = b["last"] - b["first"] == a["last"] - a["first"]
        equal = (b["priority"] == a["priority"]) & (longer | (same_length & (b["rule"] < a["rule"])))
        return contains & ((b["priority"] > a["priority"]) | equal)

    return F.filter(spans, lambda a: ~F.exists(spans, lambda b: beats(b, a)))


def scan(text: Column) -> Column:
    """``n_words, phrases, detections`` of the whole text; both lists are empty without a match.

    NULL and blank texts have no words.
    """
    text = whole_text(text)
    no_phrases = F.array().cast("array<struct<first:bigint,label:string>>")
    no_detections = F.array().cast(
        "array<struct<first:bigint,last:bigint,label:string,priority:int,score:double,rule:int>>"
    )

    def found(words: Column) -> Column:
        told = text.rlike(GATE)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.when(told, phrase_places(words)).otherwise(no_phrases).alias("phrases"),
            F.when(told, detections(words)).otherwise(no_detections).alias("detections"),
        )

    return let(word_array(text), found)
