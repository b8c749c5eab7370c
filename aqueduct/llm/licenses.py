"""Find licence statements in texts with ordered signature rules.

A text is reduced to its lower-case words. Each rule is a regular expression over them with a
priority; it runs only on texts that hold its keyword. A detection that lies within one of a higher
priority (or, at the same priority, within a longer one) is dropped, so that "GNU Lesser General
Public License" isn't also reported as the general one.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqueduct.llm.batches import plain_words

#: Phrases whose every place is reported, whatever the rules say of it.
PHRASES = {b"under the mit license": "mit", b"apache license version 2": "apache-2", b"cc by nc": "cc-by-nc"}

#: Label, keyword, and the names by which a licence goes, as patterns over lower-case words. Each name
#: has a word that starts with the keyword, such as gplv2 with gpl.
LICENCES = [
    ("agpl-3", "affero", r"(?:gnu )?affero general public licen[sc]e(?: version 3| v3)?"),
    ("agpl-3", "agpl", r"agpl(?: version)?(?: ?v?3(?: 0)?)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e(?: version [23](?: [01])?)?"),
    ("lgpl", "lgpl", r"lgpl(?: version)?(?: ?v?[23](?: [01])?)?"),
    ("gpl-2", "general", r"(?:gnu )?general public licen[sc]e (?:version |v)2(?: 0)?"),
    ("gpl-2", "gpl", r"gpl(?: version)? ?v?2(?: 0)?"),
    ("gpl-3", "general", r"(?:gnu )?general public licen[sc]e (?:version |v)3(?: 0)?"),
    ("gpl-3", "gpl", r"gpl(?: version)? ?v?3(?: 0)?"),
    ("gpl", "gpl", r"gpl"),
    ("gpl", "general", r"(?:gnu )?general public licen[sc]e"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e"),
    ("apache-2", "apache", r"apache(?: software)?(?: licen[sc]e)?(?: version)? ?v?2(?: 0)?"),
    ("apache-1", "apache", r"apache(?: software)?(?: licen[sc]e)?(?: version)? ?v?1(?: [01])?"),
    ("apache", "apache", r"apache(?: software)?(?! licen[sc]e(?: version)? ?v?[12] )"),
    ("mit", "mit", r"mit(?: x11| expat)?"),
    ("bsd-2", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-2", "freebsd", r"freebsd"),
    ("bsd-3", "bsd", r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)"),
    ("bsd-4", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd", "bsd", r"(?<!clause )(?<!simplified )(?<!new )(?<!modified )(?<!revised )(?<!original )bsd(?: style)?(?! [234] clause )"),
    ("0bsd", "0bsd", r"0bsd"),
    ("isc", "isc", r"isc"),
    ("mpl-2", "mozilla", r"mozilla public licen[sc]e(?: version)?(?: v?2(?: 0)?)?"),
    ("mpl-2", "mpl", r"mpl ?v?2(?: 0)?"),
    ("epl", "eclipse", r"eclipse public licen[sc]e(?: version)?(?: v?[12](?: 0)?)?"),
    ("epl", "epl", r"epl ?v?[12](?: 0)?"),
    ("edl", "eclipse", r"eclipse distribution licen[sc]e"),
    ("cddl", "cddl", r"cddl(?: ?v?1(?: [01])?)?"),
    ("cddl", "distribution", r"common development and distribution licen[sc]e"),
    ("eupl", "eupl", r"eupl(?: ?v?1(?: [0-2])?)?"),
    ("eupl", "european", r"european union public licen[sc]e"),
    ("artistic", "artistic", r"artistic(?: licen[sc]e)?(?: v?[12](?: 0)?)?"),
    ("boost", "boost", r"boost software(?: licen[sc]e)?"),
    ("boost", "bsl", r"bsl 1 0"),
    ("busl", "business", r"business source licen[sc]e(?: 1 1)?"),
    ("sspl", "server", r"server side public licen[sc]e"),
    ("elastic", "elastic", r"elastic licen[sc]e(?: 2 0)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("postgresql", "postgresql", r"postgresql"),
    ("python", "python", r"python software foundation"),
    ("python", "psf", r"psf(?: 2 0)?"),
    ("php", "php", r"php(?: 3 01?)?"),
    ("ruby", "ruby", r"ruby"),
    ("openssl", "openssl", r"openssl"),
    ("ofl", "sil", r"sil open font(?: licen[sc]e)?(?: 1 1)?"),
    ("odbl", "odbl", r"odbl(?: 1 0)?"),
    ("odbl", "database", r"open (?:data commons open )?database licen[sc]e"),
    ("openrail", "openrail", r"(?:creativeml |bigscience )?openrail(?: m)?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc", r"cc by(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "noderivatives", r"(?:creative commons )?attribution noncommercial noderivatives"),
    ("cc-by-nc-sa", "sharealike", r"(?:creative commons )?attribution noncommercial sharealike"),
    ("cc-by-nc", "noncommercial", r"(?:creative commons )?attribution noncommercial"),
    ("cc-by-nd", "noderivatives", r"(?:creative commons )?attribution noderivatives"),
    ("cc-by-sa", "sharealike", r"(?:creative commons )?attribution sharealike"),
    ("cc-by", "commons", r"creative commons attribution"),
]

#: How a licence is stated, with {} for its name: the sureness of the statement and its pattern.
FORMS = [
    (1.0, r"spdx licen[sc]e identifier (?:{})"),
    (0.95, r"(?:licensed|licenced|released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?(?:{})(?: licen[sc]e)?"),
    (0.9, r"(?:under|subject to) (?:the )?(?:terms of (?:the )?)?(?:{}) licen[sc]e"),
    (0.8, r"licen[sc]e (?:is )?(?:the )?(?:{})"),
    (0.7, r"(?:{}) licen[sc]e(?:d)?"),
]
#: The same for names that stand for nothing but a licence.
SOLE_FORM = 0.85, r"(?:under|subject to) (?:the )?(?:terms of (?:the )?)?(?:{})"
#: Labels of licences that share their name with a program, system, school or company.
NAMESAKES = {"apache", "apache-1", "apache-2", "artistic", "boost", "bsd", "bsd-2", "bsd-3", "bsd-4", "isc", "mit", "openssl", "php",
             "postgresql", "python", "ruby", "zlib"}
#: Statements that name no licence of the list.
NOTICES = [
    ("mit", "hereby", 0.9, r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", 0.9, r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", 0.8, r"redistribution and use in source and binary forms with or without modification"),
    ("public-domain", "domain", 0.8, r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", "reserved", 0.5, r"all rights reserved"),
    ("proprietary", "proprietary", 0.7, r"proprietary and confidential"),
]
#: One of these is in every text that a rule with a licence's name can match.
CONTEXT = b"licen", b"under", b"subject", b"spdx"


class Rule(NamedTuple):
    label: str
    keyword: bytes
    priority: float
    pattern: re.Pattern


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All rules, those of higher priority first; equals in the order of their lists."""
    made = [Rule(label, f" {word}".encode(), sure, re.compile(f" (?:{text}) ".encode())) for label, word, sure, text in NOTICES]
    for label, word, name in LICENCES:
        forms = FORMS if label in NAMESAKES else [*FORMS, SOLE_FORM]
        made += [Rule(label, f" {word}".encode(), sure, re.compile(f" (?:{form.format(name)}) ".encode())) for sure, form in forms]
    return sorted(made, key=lambda rule: -rule.priority)


def detect(line: bytes) -> list[tuple[int, int, Rule]]:
    """Start and end in ``line``, words parted by single blanks, and rule of each detection kept."""
    if not any(word in line for word in CONTEXT) and not any(f" {word} ".encode() in line for _, word, _, _ in NOTICES):
        return []
    found = []
    for rule in rules():
        if rule.keyword in line:
            found += [(m.start(), m.end(), rule) for m in rule.pattern.finditer(line)]
    kept: list[tuple[int, int, Rule]] = []
    for start, end, rule in sorted(found, key=lambda f: (-f[2].priority, f[0] - f[1])):
        if not any(a <= start and end <= b for a, b, _ in kept):
            kept.append((start, end, rule))
    return sorted(kept, key=lambda f: f[:2])


def scan(text: str) -> dict:
    """The report of one text; see ``licence_report``."""
    words = plain_words(text)
    line = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        at = line.find(b" " + phrase + b" ")
        while at >= 0:
            places.append(at)
            base.add(label)
            at = line.find(b" " + phrase + b" ", at + 1)
    found = detect(line)
    word = lambda at: line.count(b" ", 0, at)
    return {"n_words": len(words), "n_base": len(places), "first_word": word(min(places)) if places else None,
            "last_word": word(max(places)) if places else None, "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | {rule.label for _, _, rule in found})),
            "score": max([1.0] * bool(places) + [rule.priority for _, _, rule in found], default=0.0)}


REPORT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def licence_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document on the licences that its whole text states.

    n_words, n_base (the places of ``PHRASES``), first_word and last_word (the first and last such
    place, counted in words from 0, or null), base_labels, labels (those of the rules too) and score,
    the sureness of the best finding, or 0. A null text counts as empty; repeated rows stay.
    """
    shape = pa.struct([(n, {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[t])
                       for n, t in (column.split() for column in REPORT.split(", "))])

    @F.arrow_udf(REPORT)
    def report(texts: pa.Array) -> pa.Array:
        return pa.array([scan(text.as_py() or "") for text in texts], shape)

    return docs.select(F.col(id_col), report(F.col(text_col)).alias("report")).select(id_col, "report.*")
