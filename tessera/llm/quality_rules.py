"""Heuristic quality rules: a table of thresholds compiled into one projection of built-in functions.

Every measure is a ratio of whole-text counts, so a rule means the same for short and long texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.native import SPACES, let, split_words, total

SYMBOLS = "#*$%&|<>"

#: Very frequent function words by language code.
STOP_WORDS = {
    "de": "als auch auf aus bei das dem den der des die ein eine für im in ist mit nicht sich sie und von zu".split(),
    "en": "a and are as at be by for from in is it not of on or that the this to was with".split(),
    "es": "al como con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "au aux avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une".split(),
}


class Rule(NamedTuple):
    """A text passes when ``low <= measure <= high``; an open side is None."""

    name: str
    measure: str
    low: float | None
    high: float | None


DEFAULT_RULES = (
    Rule("word_length", "chars_per_word", 3.0, 10.0),
    Rule("symbols", "symbols_per_word", None, 0.1),
    Rule("exclamations", "exclamations_per_word", None, 0.3),
    Rule("stop_words", "stop_word_share", 0.06, None),
    Rule("repeated_lines", "repeated_line_share", None, 0.5),
)


def _repeated_window_words(words: Column, size: int) -> Column:
    """Number of words inside ``size``-word windows that occur twice or more in the text."""

    def widen(items: Column, step: int) -> Column:
        return let(items, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    hashes, width = words, 1
    while width < size:
        step = min(width, size - width)
        hashes, width = widen(hashes, step), width + step
    hashes = F.slice(hashes, F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(0)))

    def covered(h: Column) -> Column:
        def repeated(s: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

        starts = let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), repeated)
        return let(starts, lambda p: total(F.transform(
            p, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(p, i + 1) - x, F.lit(size))))))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
               .otherwise(covered(h)))


def quality_of(text: Column, lang: Column, rules: Sequence[Rule] = DEFAULT_RULES, min_words: int = 20,
               max_repeated_percent: int = 30, window: int = 8) -> Column:
    """A struct of counts, ``base_failed``, the names of ``failed_rules``, and ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more than
    ``max_repeated_percent`` of their words in repeated windows. A null text counts as empty and
    fails. The stop-word rule only judges languages that have a list; a null language has none.
    """
    text = F.coalesce(text, F.lit(""))
    count = lambda signs: sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(s), F.lit(""))) for s in signs),
                              start=F.lit(0)).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    stop_words = sorted({v for words in STOP_WORDS.values() for w in words for v in (w, w.capitalize(), w.upper())})
    counts = let(split_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.size(F.filter(w, lambda x: x.isin(stop_words))).alias("n_stop_words"),
        _repeated_window_words(w, window).alias("n_repeat_words")))
    chars = F.struct(count(SYMBOLS).alias("n_symbols"), count("!").alias("n_exclamations"))
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))

    def verdict(m: Column) -> Column:
        c, t, n = m["c"], m["t"], m["n"]
        per_word = lambda x: x / F.greatest(c["n_words"], F.lit(1))
        known_lang = F.coalesce(lang.isin(list(STOP_WORDS)), F.lit(False))
        measures = {
            "chars_per_word": per_word(c["word_chars"]),
            "symbols_per_word": per_word(t["n_symbols"]),
            "exclamations_per_word": per_word(t["n_exclamations"]),
            "stop_word_share": F.when(known_lang, per_word(c["n_stop_words"])),
            "repeated_line_share": n["n_dup_lines"] / F.greatest(n["n_lines"], F.lit(1)),
        }
        failed = F.array_compact(F.array(*[
            F.when((measures[r.measure] < r.low if r.low is not None else F.lit(False))
                   | (measures[r.measure] > r.high if r.high is not None else F.lit(False)), F.lit(r.name))
            for r in rules]).cast("array<string>"))
        base = (c["n_words"] < min_words) | (100 * c["n_repeat_words"] > max_repeated_percent * c["n_words"])
        return F.struct(c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"),
                        t["n_symbols"].alias("n_symbols"), n["n_dup_lines"].alias("n_dup_lines"),
                        c["n_repeat_words"].alias("n_repeat_words"), base.alias("base_failed"),
                        failed.alias("failed_rules"))

    judged = let(F.struct(counts.alias("c"), chars.alias("t"), line_counts.alias("n")), verdict)
    return let(judged, lambda v: v.withField("kept", ~v["base_failed"] & (F.size(v["failed_rules"]) == 0)))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", **options) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, all columns unchanged."""
    return docs.where(quality_of(docs[text], docs[lang], **options)["kept"])
