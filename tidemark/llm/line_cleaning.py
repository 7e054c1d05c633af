"""Line-first quality rules, as Spark column expressions.

Every line of a text is judged on its own (punctuation, navigation, boilerplate),
failing lines are removed, and a document that loses too much of its text is
rejected.  Documents that are too short or repeat themselves are rejected as well.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Lines that site templates put around the text, in English, German, French and Spanish.
BOILERPLATE = (
    r"(?iu)all rights reserved|\bcookies?\b|privacy policy|terms of (use|service)|enable javascript"
    r"|lorem ipsum|click here|sign (in|up)\b|log ?in\b|subscribe (now|to our)|powered by|back to top"
    r"|share (this|on)|skip to (main )?content|read more|follow us"
    r"|alle rechte vorbehalten|datenschutz|impressum|nutzungsbedingungen|hier klicken|jetzt (anmelden|registrieren|abonnieren)"
    r"|newsletter|nach oben|weiterlesen|mehr erfahren|zum inhalt springen|folgen sie uns"
    r"|tous droits réservés|politique de confidentialité|mentions légales|conditions d['’]utilisation|cliquez ici"
    r"|se connecter|s['’]inscrire|lire la suite|en savoir plus|haut de page|suivez-nous"
    r"|todos los derechos reservados|política de privacidad|aviso legal|términos (de uso|y condiciones)|haga clic"
    r"|iniciar sesión|suscríbete|leer más|volver arriba|síguenos"
)
# Between the entries of menus and breadcrumbs.
SEPARATOR = r"\s[|»›•·](?=\s)"
# Decoration stuck to the end of a word: "word***", "WORD!!".
DECORATED = r"(?<=[^\s!?#*$%&|<>])([#*$%&|<>]{2,}|[!?]{2,})"

# What ends a sentence or a part of one, closing quotes and brackets included.
ENDED = r"[.!?:;,…。！？；：，、।؟][\"'”’»)\]]*[\x20\x09-\x0D]*$"
ENTRY_WORDS = 4  # at most in a menu entry
ENTRIES = 4  # lines in a row that make a menu
KEYWORDS = 20  # words in a line without any punctuation
# Before a line that isn't blank; blank lines belong to the line above them.
LINE_START = r"\n(?=[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D])"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once even where ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: its runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACES), "")


def _window_hashes(words: Column) -> Column:
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashed, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - REPEAT_WINDOW),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(REPEAT_WINDOW)])))
    return F.when(F.size(words) >= REPEAT_WINDOW, windows).otherwise(F.array().cast("array<bigint>"))


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once; sorting finds them without comparing all pairs."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(o: Column) -> Column:
        same = lambda x, k: (F.get(o, k - 1)["h"] == x["h"]) | (F.get(o, k + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(o, lambda x, k: F.coalesce(same(x, k), F.get(o, k - 1)["h"] == x["h"],
                                                                            F.get(o, k + 1)["h"] == x["h"], F.lit(False))),
                                        lambda x: x["i"]))

    def length(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(REPEAT_WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, x: a + x)

    return _let(_let(ordered, repeated), length)


def repeated_words(words: Column) -> Column:
    """Number of words lying in an 8-word window that occurs at least twice in the text."""
    return _let(_window_hashes(words), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint")).otherwise(_covered(w)))


def line_fails(line: Column) -> Column:
    """True where a line by itself breaks a punctuation, navigation or boilerplate rule; blank lines pass."""
    n_words = F.size(words_of(line))
    decorated = F.regexp_count(line, F.lit(DECORATED))
    # Words are counted last, as few lines need it.
    unpunctuated = ~line.rlike(r"\p{IsPunctuation}") & (n_words >= KEYWORDS)
    return ((F.regexp_count(line, F.lit(SEPARATOR)) >= 2) | (F.length(line) < 200) & line.rlike(BOILERPLATE) | (decorated > 0) & (decorated * 3 > n_words)
            | unpunctuated)


def in_menu(lines: Column) -> Column:
    """For each line, whether it is one of several short lines in a row that end without punctuation."""
    entry = F.transform(lines, lambda x: (F.length(x) < 60) & (F.size(words_of(x)) <= ENTRY_WORDS) & ~x.rlike(ENDED))
    near = lambda flags, i: F.coalesce(F.get(flags, i), F.lit(False))
    starts = lambda e: F.transform(e, lambda x, i: reduce(and_, [near(e, i + k) for k in range(1, ENTRIES)], x))
    covered = lambda s: F.transform(s, lambda x, i: reduce(or_, [near(s, i - k) for k in range(1, ENTRIES)], x))
    return _let(_let(entry, starts), covered)


def _measures(text: Column, max_lost: float) -> Column:
    lines = F.split(text, "\n")
    full = lambda ls: F.filter(ls, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    total = lambda ls: F.aggregate(ls, F.lit(0).cast("bigint"), lambda a, x: a + F.length(x))

    def judged(ls: Column) -> Column:
        good = _let(in_menu(ls), lambda menu: F.filter(ls, lambda x, i: ~F.get(menu, i) & ~line_fails(x)))
        return _let(good, lambda g: F.struct(
            F.array_join(g, "\n").alias("clean_text"),
            (total(ls) - total(g)).alias("lost_chars"),
            (total(ls) - total(g) <= max_lost * total(ls)).alias("enough_left")))

    return _let(words_of(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        total(w).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        _let(full(lines), lambda ls: (F.size(ls) - F.size(F.array_distinct(ls))).cast("bigint")).alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
        _let(F.split(text, LINE_START), judged).alias("lines")))


def verdict(text: Column, max_lost: float = 0.3, min_words: int = 20, max_repeated_pct: int = 30) -> Column:
    """The measures and the judgement of one text, as a struct; see ``judge`` for its fields."""

    def judged(m: Column) -> Column:
        base_failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeated_pct * m["n_words"])
        return F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            base_failed.alias("base_failed"), (~base_failed & m["lines"]["enough_left"]).alias("kept"),
            m["lines"]["lost_chars"].alias("lost_chars"), m["lines"]["clean_text"].alias("clean_text"))

    return _let(_measures(F.coalesce(text, F.lit("")), max_lost), judged)


def judge(docs: DataFrame, max_lost: float = 0.3, min_words: int = 20, max_repeated_pct: int = 30) -> DataFrame:
    """Measure and judge each document of ``docs(doc_id, text)``; other columns are not read.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, lost_chars and clean_text (the text without failing lines).  A null text counts as
    empty and is rejected; very long ones are judged whole; null and repeated ids are returned as they come, one row per input
    row; an empty table gives an empty result.
    """
    return docs.select("doc_id", verdict(F.col("text"), max_lost, min_words, max_repeated_pct).alias("v")).select("doc_id", "v.*")
