"""License notices in texts, also with small mistakes in them.

A notice of ``m`` characters may differ in ``k`` places. Cut into ``k + 1``
pieces, at least one piece must then stand in the text unchanged, so a plain
search for the pieces finds every candidate. Around a candidate, the regex
library matches the whole notice with at most ``k`` errors and gives its span.

Texts are compared as words: runs of ASCII letters and digits and non-ASCII
characters, A-Z in lower case, joined by single spaces. A notice must begin and
end at a word. Its short words must stand there unchanged: one letter would turn
"mit" into "bit", or one license into another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.session import ship_package

# Label and wording of common notices.
NOTICES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("mpl", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc", "licensed under a creative commons"),
    ("cc-by", "licensed under cc by"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("proprietary", "all rights reserved"),
]
BETWEEN_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
SHORT_WORD = 4  # letters
MATCHES = "n_words long, matches array<struct<label:string,phrase:string,word:long,errors:int>>"


class Notice:
    """A notice with its pieces and its pattern."""

    def __init__(self, label: str, phrase: str, chars_per_error: int):
        self.label, self.phrase, self.size = label, phrase, len(phrase)
        self.errors = max(self.size // chars_per_error, int(" " in phrase))
        cuts = [self.size * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.pieces = [(phrase[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
        self.exact = {w for w in phrase.encode().split() if len(w) <= SHORT_WORD}
        fuzzy = b"{e<=%d}" % self.errors if self.errors else b""
        self.pattern = regex.compile(rb"(?b)(?<![^ ])(?:" + regex.escape(phrase.encode()) + rb")" + fuzzy + rb"(?![^ ])")

    def find(self, words: bytes) -> dict[int, int]:
        """First byte and number of errors of each place of the notice."""
        found: dict[int, int] = {}
        for piece, offset in self.pieces:
            at = words.find(piece)
            while at >= 0:
                start = at - offset
                match = self.pattern.search(words, max(0, start - self.errors), start + self.size + self.errors + 1)
                if match and words[match.end() : match.end() + 1] in (b"", b" ") and self.exact.issubset(match[0].split()):
                    errors = sum(match.fuzzy_counts)
                    found[match.start()] = min(errors, found.get(match.start(), errors))
                at = words.find(piece, at + 1)
        return found


def scan(text: str | None, notices: Iterable[Notice]) -> tuple[int, list[dict]]:
    """Number of words of a text, and its notices in the order of their places."""
    words = (text or "").encode("utf-8", "replace").translate(BETWEEN_WORDS).split()
    joined = b" ".join(words)
    places = sorted((at, n.label, n.phrase, errors) for n in notices for at, errors in n.find(joined).items())
    matches, last, word = [], 0, 0
    for at, label, phrase, errors in places:
        word += joined.count(b" ", last, at)
        last = at
        matches.append({"label": label, "phrase": phrase, "word": word, "errors": errors})
    return len(words), matches


def find_notices(docs: DataFrame, text: Column, id_col: str = "doc_id", notices: list[tuple[str, str]] = NOTICES, chars_per_error: int = 12) -> DataFrame:
    """One row per document: id, n_words and matches, an array with the label,
    phrase, first word (from 0) and errors of every place of every notice.

    ``notices`` are pairs of label and phrase; a phrase is written as its words in
    lower case with single spaces. One error is allowed per ``chars_per_error``
    characters, and one in any phrase of several words, but none in words of up to four
    letters. A null text is empty. Repeated rows stay, other columns are left out.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(MATCHES)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sought = [Notice(label, phrase, chars_per_error) for label, phrase in notices]
        for texts in batches:
            yield pd.DataFrame([scan(t, sought) for t in texts], columns=["n_words", "matches"])

    return docs.select(F.col(id_col), find(text).alias("found")).select(id_col, "found.n_words", "found.matches")
