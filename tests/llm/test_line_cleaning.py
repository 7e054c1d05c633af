import os
import re
from collections import Counter

from tidemark.llm.line_cleaning import judge


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def check(docs):
    rows = judge(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == docs.count()
    for r in rows:
        assert tuple(r)[1:7] == expected(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)
    return rows


def test_measures_match_brute_force(spark, sf001, odd_docs, no_docs):
    check(odd_docs)
    assert judge(no_docs).count() == 0
    check(spark.read.parquet(os.path.join(sf001, "documents.parquet")))


def test_clean_documents_stay_and_poor_ones_go(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = judge(spark.read.parquet(os.path.join(sf001, "documents.parquet"))).join(labels, "doc_id").collect()
    good, poor = [r for r in rows if r.quality == 1 and r.n_words >= 20], [r for r in rows if r.quality == 0]
    assert sum(r.kept for r in good) >= 0.99 * len(good)
    assert sum(r.kept for r in poor) <= 0.1 * len(poor)


def test_failing_lines_are_removed(spark):
    # A page invented for the test: a menu, text, and a footer.
    body = "\n".join(f"Sentence number {i} says something new about topic {i * i}, and then it ends." for i in range(8))
    row = judge(spark.createDataFrame([(1, f"Home | News | Sport | About\n{body}\nAll rights reserved.")], "doc_id int, text string")).first()
    assert row.kept and row.clean_text == body and row.lost_chars == 47


def test_pages_of_navigation_and_templates_go(spark):
    # Pages invented for the test.
    menu = "\n".join(f"{a} {b}" for a in ("Home", "World", "Sport", "Travel", "Science") for b in ("news", "today", "archive", "photos"))
    german = "\n".join(["Zum Inhalt springen", "Diese Seite verwendet Cookies, damit sie besser funktioniert.", "Jetzt anmelden und keine Nachricht mehr verpassen!",
                        "Impressum und Datenschutz finden Sie hier.", "Alle Rechte vorbehalten."])
    keywords = " ".join(f"cheap{i} hotel{i}" for i in range(20))
    body = "\n\n".join(f"Paragraph {i} tells of {i * i} things that happened, one after another." for i in range(8))
    headed = f"A short title\n\n{body}\n\nThe end"
    pages = [(1, menu), (2, german), (3, keywords), (4, headed), (5, f"{menu[:60]}\n\n{headed.replace('A short title', 'A short title.')}")]
    rows = {r.doc_id: r for r in judge(spark.createDataFrame(pages, "doc_id int, text string")).collect()}
    assert [rows[i].base_failed for i in range(1, 6)] == [False] * 5
    assert [rows[i].kept for i in range(1, 6)] == [False, False, False, True, True]
    assert rows[4].clean_text == headed and rows[5].clean_text.startswith("A short title.")
