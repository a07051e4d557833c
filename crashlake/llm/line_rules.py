"""Line-first cleaning: judge every line of a text, then the text by what is left.

A line fails if it does not end like a sentence, looks like navigation, or is
a known kind of boilerplate. Failing lines are removed. A document is rejected
if too much of its text went with them, or if its base figures already speak
against it (too few words, mostly repeated phrases, or symbols everywhere).

Everything is built-in Spark SQL over one row at a time: no shuffle, and no
Python on the executors. A NULL text counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.llm.text_columns import once

WHITE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

#: The last character of a sentence, and what may stand after it: white space, closing quotes and brackets.
SENTENCE_ENDS = ".!?:;…。！？؟।۔။።։។"
#: Letters of scripts that write no mark at a sentence's end.
UNMARKED = r"[\p{IsThai}\p{IsLao}]"
AFTER_END = " \t\n\x0b\f\r" + "])}\"'”’»›"
#: Menu-like lines: several separators, a bare link list, or a lone menu word.
NAVIGATION = (
    r"^(?:[^|›»·•]*[|›»·•]){3}"
    r"|(?i:^(?:home|menu|search|log ?in|sign (?:in|up)|register|next|previous|back to top|skip to content"
    r"|read more|share this|contact us|about us|site ?map)\W*$)"
)
#: Notices that pages repeat and no reader needs.
BOILERPLATE = (
    r"(?i:\b(?:all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|uses? cookies"
    r"|enable javascript|lorem ipsum|subscribe to our|released under the [\w .-]+ licen[sc]e"
    r"|licensed under the)\b|^\s*(?:copyright|©))"
)

#: A longer line is prose, even if it mentions a licence or holds separators.
MAX_NOTICE_CHARS = 200

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Text with more symbols a word is code, markup or noise.
MAX_SYMBOLS_PER_WORD = 0.5
#: A document that loses a larger share of its characters is rejected.
MAX_LOST_SHARE = 0.5


def _words(text: Column) -> Column:
    """Runs of characters outside white space."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITE}]+"), F.lit(0))


def _visible(words: Column) -> Column:
    """Code points in all words of a text."""
    return F.length(F.array_join(words, "")).cast("long")


def line_passes(line: Column) -> Column:
    """Whether one line survives: a sentence end, no navigation, no boilerplate."""
    last = F.substring(F.rtrim(line, F.lit(AFTER_END)), -1, 1)
    ends_well = last.isin(*SENTENCE_ENDS) | last.rlike(UNMARKED)
    return ends_well & ~((F.length(line) <= MAX_NOTICE_CHARS) & (line.rlike(NAVIGATION) | line.rlike(BOILERPLATE)))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window occurring twice or more.

    Windows are compared by 64-bit hash. Each repeated window adds the words
    that the repeated window before it does not already cover.
    """

    def covered(places: Column) -> Column:
        new = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(p - F.get(places, i - 1), F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(hashes: Column) -> Column:
        # Sorted by hash, equal windows are neighbours, so no window is searched for among all others.
        def again(ordered: Column) -> Column:
            return F.filter(ordered, lambda w, i: (w["h"] == F.get(ordered, i - 1)["h"]) | (w["h"] == F.get(ordered, i + 1)["h"]))

        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        places = F.sort_array(F.transform(once(F.sort_array(placed), again), lambda w: w["i"]))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(once(places, covered))

    def hashes(ws: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(ws) - 3), lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2))
        )

    return once(words, lambda ws: F.when(F.size(ws) < 4, F.lit(0).cast("long")).otherwise(once(hashes(ws), repeated)))


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = MAX_LOST_SHARE) -> DataFrame:
    """Every row of ``docs`` with its cleaned text and its verdict.

    Adds ``clean_text``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_lines``, ``n_bad_lines``,
    ``lost_share``, ``base_failed`` and ``kept``, replacing columns of those
    names. Lines without a word are neither judged nor counted as lost, and
    stay where they are. Repeated rows are judged alike.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def has_word(line: Column) -> Column:
        return line.rlike(f"[^{WHITE}]")

    lines = F.split(whole, "\n")
    judged = docs.withColumns(
        {
            "_w": _words(whole),
            "_kept": F.filter(lines, lambda line: ~has_word(line) | line_passes(line)),
            "n_lines": F.size(lines).cast("long"),
            "n_dup_lines": once(
                F.filter(lines, has_word), lambda ls: (F.size(ls) - F.size(F.array_distinct(ls))).cast("long")
            ),
            "n_symbols": (F.length(whole) - F.length(F.regexp_replace(whole, f"[{SYMBOLS}]+", ""))).cast("long"),
        }
    )
    measured = judged.withColumns(
        {
            "n_words": F.size("_w").cast("long"),
            "word_chars": _visible(F.col("_w")),
            "n_repeat_words": _repeated_words(F.col("_w")),
            "n_bad_lines": F.col("n_lines") - F.size("_kept"),
            "clean_text": F.array_join("_kept", "\n"),
        }
    ).drop("_w", "_kept")
    lost = F.coalesce(1 - F.length("clean_text") / F.nullif(F.length(whole), F.lit(0)), F.lit(0.0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumns({"lost_share": lost, "base_failed": failed}).withColumn(
        "kept",
        ~F.col("base_failed")
        & (F.col("lost_share") <= max_lost)
        & (F.col("n_symbols") <= MAX_SYMBOLS_PER_WORD * F.col("n_words")),
    )
