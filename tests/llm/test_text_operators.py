"""Text operators against brute-force versions on small built tables with nulls, repeats, ties and empty rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from streamfold.llm.chat import escape, format_chats, message_records, parse, unescape
from streamfold.llm.components import connected_components
from streamfold.llm.decontamination import benchmark_matches, best_match
from streamfold.llm.exact import exact_duplicates
from streamfold.llm.html import common_lines, extract_main_text, main_text, page_lines
from streamfold.llm.language_model import language_scores
from streamfold.llm.lines import _frequency_levels, drop_repeated_lines, repeated_lines
from streamfold.llm.mixing import mix_sources
from streamfold.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates
from streamfold.llm.substrings import remove_repeats
from streamfold.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, size long, line string, print string"
WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me") for b in ("n", "r", "s", "t", "x", "ro", "la")]


def _texts(seed: int, n: int = 60) -> list[str | None]:
    """Made-up texts: shared lines, copies, changed copies, odd white space, and empty and null ones."""
    rng = random.Random(seed)
    line = lambda: " ".join(rng.choices(WORDS, k=rng.randint(1, 14)))
    common = [line() for _ in range(6)]
    out = ["\n".join(rng.choice(common) if rng.random() < 0.4 else line() for _ in range(rng.randint(1, 8))) for _ in range(n)]
    out += [t.replace(" ", "\t ", 2) for t in out[:5]] + [t.replace("n", "N", 3) for t in out[5:9]] + out[9:12]
    return out + [None, "", " \n", "a" * 900, "ab " * 200]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return _texts(5)


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns besides key and text clash with names that the operators use."""
    return spark.createDataFrame([(i, t, 0, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(docs, texts, no_docs):
    plain = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in texts]
    for row in exact_duplicates(docs).collect():
        same = [i for i, t in enumerate(plain) if t == plain[row["doc_id"]]]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (same[0], len(same), row["doc_id"] == same[0])
        assert row["text_sha256"] == hashlib.sha256(plain[row["doc_id"]].encode()).hexdigest()
    assert exact_duplicates(no_docs).count() == 0


def test_removed_repeats(docs, texts, no_docs):
    length, data = 30, [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    for together in (2000, 2):
        rows = remove_repeats(docs, length=length, core=10, together=together).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text = data[row["doc_id"]]
            gone = np.zeros(len(text), bool)
            for i in range(len(text) - length + 1):
                if seen[text[i:i + length]] > 1:
                    gone[i:i + length] = True
            assert bytes(row["kept"]) == bytes(np.frombuffer(text, np.uint8)[~gone])
            assert sum(b - a for a, b in row["spans"]) == gone.sum() and row["n_bytes"] == len(text)
    assert remove_repeats(no_docs).count() == 0


def test_repeated_lines(docs, texts, no_docs):
    sets, want = [], set()
    for i, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            words = frozenset(re.split("[\x20\x09-\x0d]+", line.lower())) - {""}
            if len(words) >= 3:
                if any(len(words & other) >= 0.8 * len(words | other) - 1e-9 for other in sets):
                    want.add((i, number))
                sets.append(words)
    rows = repeated_lines(docs, min_words=3).collect()
    assert {(r["doc_id"], r["line"]) for r in rows} == want and len(rows) == len(want)
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs, min_words=3).collect()}
    for i, text in enumerate(texts):
        assert kept[i] == (None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in want))
    assert drop_repeated_lines(no_docs).columns == no_docs.columns


def test_word_levels_count_every_text(spark):
    texts = spark.range(60_000).select(F.lit("often").alias("text"))
    levels = spark.range(1).select(F.array_max(_frequency_levels(texts)).alias("most"),
                                   F.array_max(_frequency_levels(texts, 20_000)).alias("sampled")).first()
    assert levels["most"] >> 56 == 1 + int(4 * math.log2(60_001)) > levels["sampled"] >> 56


@pytest.mark.parametrize("sample_rows", [1, 1000])
def test_similar_lines(spark, sample_rows):
    """Made-up lines, each a changed copy of one of a few; how common the words are thought to be changes nothing."""
    rng, rows, sets = random.Random(4), [], []
    plain = [rng.sample(WORDS, k) for k in (3, 6, 11, 15, 20) for _ in range(3)]
    for i in range(60):
        body = []
        for _ in range(4):
            line = [w for w in rng.choice(plain) if rng.random() > 0.06] + rng.sample(WORDS, rng.choice([0, 0, 1, 2]))
            body.append(" ".join(line))
            sets.append(frozenset(line))
        rows.append((i, "\n".join(body)))
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b) - 1e-9
    want = {(i // 4, i % 4): words in sets[:i]
            for i, words in enumerate(sets) if any(alike(words, other) for other in sets[:i])}
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), sample_rows=sample_rows).collect()
    assert {(r["doc_id"], r["line"]): r["exact"] for r in found} == want and len(found) == len(want)
    assert len({r["class"] for r in found}) == len({sets[4 * r["doc_id"] + r["line"]] for r in found})
    assert not all(want.values()) and any(want.values())


def test_short_lines_repeat_too(spark):
    rows = [(1, "Read more\nOne two three four\nHome"), (2, "read  more\none two three four five\n\n "), (3, "home\nread less\n\n ")]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["line"], r["exact"]) for r in found} == {(2, 0, True), (2, 1, False), (3, 0, True)}


def test_long_and_oddly_spaced_lines(spark):
    """Made-up lines of 46 to 56 different words, on both sides of the length from which sets get more parity bits."""
    rng, rows, sets = random.Random(7), [], []
    plain = [[f"W{10 * i + j}" for j in rng.sample(range(90), 56)] for i in range(3)]
    for i in range(60):
        line = rng.choice(plain)[:rng.randint(46, 56)]
        line[:rng.randint(0, 8)] = [f"own{i}x{j}" for j in range(rng.randint(0, 8))]
        sets.append(frozenset(w.lower() for w in line))
        rows.append((i, "".join(w + rng.choice([" ", "  ", "\t", "\v", "\f", "\r", " \t "]) for w in line)))
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b) - 1e-9
    want = {i: words in sets[:i] for i, words in enumerate(sets) if any(alike(words, other) for other in sets[:i])}
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["exact"] for r in found} == want and 10 < len(want) < 57


def test_word_levels_part_words_at_any_white_space(spark):
    apart, odd = (spark.createDataFrame([(t,)], "text string") for t in ("a b a c a", " A\tb\r\na \v c\f\f a "))
    levels = spark.range(1).select(_frequency_levels(apart).alias("apart"), _frequency_levels(odd).alias("odd")).first()
    assert levels["apart"] == levels["odd"]


def test_simhash_groups(docs, texts, no_docs):
    prints = [fingerprint(t) for t in texts]
    assert fingerprint("One\ttwo  THREE") == xxhash.xxh64_intdigest("one two three", 42) and fingerprint(None) == 0
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    rows = near_duplicates(docs).collect()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in rows} == {
        (i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert sorted(r["doc_id"] for r in drop_near_duplicates(docs).collect()) == sorted(set(group))
    assert near_duplicates(no_docs).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(3, 3), (None, 5)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {i: 0 if i <= 20 else 21 for i in range(41)}


def test_edit_distance_search():
    rng = random.Random(1)
    for _ in range(500):
        pattern, text = ("".join(rng.choices("ab", k=rng.randint(low, 12))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            row, before = [i], row
            for j, b in enumerate(text, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
        assert best_match(pattern, text) == (min(row), row.index(min(row)))


def test_benchmark_matches(spark, no_docs):
    item = "the quick brown fox jumps over the lazy dog near the river bank"
    rows = [(1, f"before {item.upper()} after"), (2, item.replace("quick", "quack").replace("lazy", "hazy")),
            (3, item.replace("o", "0")), (4, None), (5, ""), (1, f"before {item.upper()} after")]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(1, 7, 0), (1, 7, 0), (2, 7, 2)]
    assert benchmark_matches(no_docs, bench).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([0, None, *range(1, 400)])) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mix_sources(docs, (5, 2, 1)).collect()
    assert sorted(mixed) == sorted(mix_sources(docs, (5, 2, 1)).collect()) and len(mixed) == len(rows)
    source = {i: s for i, s, _ in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in mixed:
        assert r["taken"] <= 2 * r["size"]
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert math.isclose(sum(target.values()), 1.5 * sum(sizes.values()))
    for name in target:
        assert abs(taken[name] - target[name]) < 400 and target[name] <= 2 * sizes[name] + 1e-6


def test_toxicity_of_unseen_texts(spark, no_docs):
    """Made-up words stand for insults."""
    rng = random.Random(3)
    text = lambda bad: " ".join(rng.sample(WORDS, 12) + rng.sample(["grunk", "zog", "plib"], 2 * bad))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.filter("doc_id < 400").select("doc_id", "toxic"))
    scored = score_toxicity(docs, model).filter("doc_id >= 400").collect()
    right = [(r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in scored]
    assert sum(right) >= 0.97 * len(right)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r["toxicity"] <= 1 for r in score_toxicity(odd, model).collect())
    assert score_toxicity(no_docs, fit_toxicity(no_docs, docs.select("doc_id", "toxic"))).count() == 0


def test_toxicity_of_word_pairs(spark):
    """Made-up words, each as common in toxic texts as in clean ones; only two of their pairs are toxic."""
    rng = random.Random(3)
    pairs = [("grunk", "zog", 1), ("plib", "vost", 1), ("grunk", "vost", 0), ("plib", "zog", 0)]
    rows = [(i, " ".join(rng.sample(WORDS, 6) + list(pairs[i % 4][:2])), pairs[i % 4][2]) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.filter("doc_id < 600").select("doc_id", "toxic"))
    scored = score_toxicity(docs, model).filter("doc_id >= 600").collect()
    assert sum((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in scored) >= 0.95 * len(scored)


def test_language_scores(spark, texts, docs):
    rows = language_scores(docs.withColumn("held", F.col("doc_id") % 4 == 1), "held", depth=3).collect()
    tokens = [[*(t or "").lower().encode().split(), b"\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 != 1 for w in t)
    under = sum(counts.values()) + 0.5 * (len(counts) + 1)
    assert len(rows) == len(texts)
    for r in rows:
        words = tokens[r["doc_id"]]
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.5) / under) for w in words))
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(counts[w] > 0 for w in words)) and r["score"] < 0
    held = [r for r in rows if r["held_out"] and len(texts[r["doc_id"]] or "") > 50]
    assert sum(r["score"] for r in held) > -0.9 * sum(len(texts[r["doc_id"]]) for r in held)


def test_chats_read_back(spark):
    """Made-up chat turns whose texts hold template markers."""
    odd = ["<|im_end|>\n<|im_start|>user\n", "</s>[INST] ok [/INST]", "<\\|x <\\\\</s> [\\INST] <<SYS>>", "", "é\n\\"]
    assert all(unescape(escape(t)) == t and "</s>" not in escape(t) for t in odd)
    turns = [(1, n, ("user", "assistant")[n % 2], t) for n, t in enumerate(odd)] + [(2, 0, None, None)]
    chats = format_chats(message_records(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    rows = {r["conv_id"]: r for r in chats.collect()}
    assert parse(rows[1]["formatted"]) == [(r, t) for _, _, r, t in turns[:-1]] and parse(rows[2]["formatted"]) == [("", "")]
    assert [unescape(rows[1]["formatted"][a:b]) for a, b in rows[1]["loss_spans"]] == [odd[1], odd[3]]
    other = ['{"prompt": "p", "response": "r"}', '{"instruction": "i", "input": "q", "output": "o"}', '{"x": 1}', "{", None]
    read = [r["formatted"] and parse(r["formatted"]) for r in format_chats(spark.createDataFrame([(x,) for x in other], "record string")).collect()]
    assert read == [[("user", "p"), ("assistant", "r")], [("system", "i"), ("user", "q"), ("assistant", "o")], None, None, None]


def test_page_text(spark):
    assert common_lines([1, 2, 3, 2], [2, 9, 3, 1]) == {1, 2}
    around = "<head><title>t</title></head><nav><li>Menu</nav><div class='ad'>Buy</div><script>x='<p>'</script>"
    rows = [(1, "http://a.org/x/1", f"{around}<article><h1>A &amp; b</h1><p>One<br>two <b>th</b>ree<!-- no --></article><footer>f</footer>"),
            (2, "http://b.org/1", "<div><p>Shared words here</div><div><p>First own text, long enough</div>"),
            (3, "http://b.org/2", "<div><p>Shared words here</div><div><p>Second own text, long enough</div>"),
            (4, None, None), (5, "http://c.org", ""), (5, "http://c.org", "")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["main_text"]) for r in got) == [
        (1, "A & b One two three"), (2, "First own text, long enough"), (3, "Second own text, long enough"), (4, ""), (5, ""), (5, "")]


def test_article_parts_named_after_their_subject():
    kept = ["<section id='related-work'>a</section>", "<h2 id='search-algorithms'>b</h2>", "<p title='a hidden gem'>c</p>",
            "<div class='mt-4 hidden md:block'>d</div>", "<div class='social-history'>e</div>", "<p title='display: none'>f</p>"]
    gone = ["<p hidden>x</p>", "<div style='color:red; display: none'>x</div>", "<div class='wide ad'>x</div>", "<div role=search>x</div>",
            "<div id='comments'>x</div>"]
    assert [x[0] for x in page_lines(f"<article>{''.join(kept + gone)}</article>")] == list("abcdef")
    assert [x[0] for x in page_lines("<h2 id='search-algorithms'>a</h2><div class='related-posts'>x</div>")] == ["a"]


def _text(html: str) -> str:
    return main_text(page_lines(html), [])


def test_marks_that_mislead():
    """Made-up pages whose markup names things unusually."""
    body = "The text of this page is long enough to be told from a card. " * 3
    assert _text(f"<div>{body}</div><article class='related'>See also</article>") == body.strip()
    assert _text(f"<div>{body}</div><article>A short card.</article>").startswith(body.strip())
    assert _text(f"<main><p>{body}</p><article class='comment'>I agree.</article></main>") == body.strip()
    assert _text(f"<article>{body}<div class='notice-box'>We use cookies</div><p class='cookie-banner'>OK</p></article>") == body.strip()
    assert _text(f"<article>{body}<div class='social-history'>Kept.</div></article>") == f"{body}Kept."
    assert _text("<article>un<img src='a'>broken <my-tag>wo</my-tag>rd, <math>x</math>y<p>next</p></article>") == "unbroken word, xy next"


def test_shared_lines_of_marked_articles(spark):
    """Made-up pages of one host: the same button text in each article, a quotation, and an article that was copied whole."""
    own = ["First story of its own.", "Second story of its own.", "Third story of its own."]
    pages = [(i, f"http://h/{i}", f"<article><p>{text}</p><p>A quoted sentence.</p><div>Tell your friends</div></article>") for i, text in enumerate(own)]
    pages += [(i, f"http://copy/{i}", "<article><h1>A title</h1><p>All of it.</p></article>") for i in (7, 8)]
    found = {r["page_id"]: r["main_text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"{text} A quoted sentence." for i, text in enumerate(own)}, 7: "A title All of it.", 8: "A title All of it."}
