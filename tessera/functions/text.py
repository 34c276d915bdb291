"""Text helpers shared by the retrieval, chat and contract jobs.

Spark's ``trim`` only removes spaces, while the behaviour documented for these jobs follows the
usual "strip white space" rule (tabs, newlines, form feeds, no-break spaces, ...). The character
class below is that set, written once and used by every strip and blank test.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Characters treated as white space when stripping or testing for blank text:
# tab, line feed, vertical tab, form feed, carriage return, the four information separators,
# space, next line, no-break space, ogham space, the en quad..hair space range, line and
# paragraph separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (all kinds, not only spaces)."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_blank(c: str | Column) -> Column:
    """True when the text is null or holds only white space."""
    col = _col(c)
    return col.isNull() | col.rlike(f"^{WHITESPACE_CLASS}*$")


def collapse_ws(c: str | Column) -> Column:
    """Strip, then replace inner runs of white space by one space."""
    return F.regexp_replace(strip_ws(c), f"{WHITESPACE_CLASS}+", " ")


@pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form (Spark has no built-in normaliser)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


@pandas_udf(T.StringType())
def nfc_casefold(s: pd.Series) -> pd.Series:
    """NFC, then full Unicode case folding (so 'Straße' and 'STRASSE' compare equal)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v).casefold() if isinstance(v, str) else None)


def _split_once(text: str, sep: str) -> list[str]:
    """Split on ``sep`` keeping the separator at the start of the following piece."""
    if sep == "":
        return list(text)
    parts = text.split(sep)
    pieces = [parts[0]] + [sep + p for p in parts[1:]]
    return [p for p in pieces if p != ""]


def _merge(pieces: list[str], size: int, overlap: int) -> list[str]:
    """Pack pieces greedily up to ``size``; after each chunk keep a tail of at most ``overlap``."""
    out: list[str] = []
    current: list[str] = []
    total = 0
    for piece in pieces:
        n = len(piece)
        if total + n > size and current:
            chunk = "".join(current).strip()
            if chunk:
                out.append(chunk)
            while total > overlap or (total + n > size and total > 0):
                total -= len(current[0])
                current = current[1:]
        current.append(piece)
        total += n
    chunk = "".join(current).strip()
    if chunk:
        out.append(chunk)
    return out


SEPARATORS = ("\n\n", "\n", " ", "")


def split_text_value(text: str | None, size: int = 500, overlap: int = 100,
                     separators: tuple[str, ...] = SEPARATORS) -> list[str]:
    """Split one text into overlapping chunks at paragraph, line, word, then character boundaries.

    The first separator that occurs in the text is used; pieces too long for a chunk are split
    again with the later separators; short pieces are packed greedily. Chunks are stripped of
    white space and empty ones dropped. Lengths count code points.
    """
    if overlap > size:
        raise ValueError(f"chunk overlap {overlap} is larger than chunk size {size}")
    if text is None or text == "":
        return []
    sep = separators[-1]
    rest: tuple[str, ...] = ()
    for i, s in enumerate(separators):
        if s == "":
            sep = s
            break
        if s in text:
            sep = s
            rest = separators[i + 1:]
            break
    chunks: list[str] = []
    good: list[str] = []
    for piece in _split_once(text, sep):
        if len(piece) < size:
            good.append(piece)
            continue
        if good:
            chunks.extend(_merge(good, size, overlap))
            good = []
        if not rest:
            stripped = piece.strip()
            if stripped:
                chunks.append(stripped)
        else:
            chunks.extend(split_text_value(piece, size, overlap, rest))
    if good:
        chunks.extend(_merge(good, size, overlap))
    return chunks


def split_text_udf(size: int = 500, overlap: int = 100):
    """Vectorised (Arrow batch) UDF returning the chunk texts of each input text."""
    if overlap > size:
        raise ValueError(f"chunk overlap {overlap} is larger than chunk size {size}")

    @pandas_udf(T.ArrayType(T.StringType()))
    def _split(s: pd.Series) -> pd.Series:
        return s.map(lambda v: split_text_value(v, size, overlap) if isinstance(v, str) else [])

    return _split
