"""The text operators on small made-up rows, held against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from oenoml.llm import (compression_model, decontamination, language, main_text, near_duplicates, packing,
                        personal_data, quality_classifier, quality_rules, repeated_passages)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, key string, length int"


def _made_up_texts() -> list[str | None]:
    """Random prose with copies, near copies, a shared passage and odd texts."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 11))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n)) + "."
    base, passage = prose(120), prose(45)
    texts = [prose(rng.randint(1, 150)) for _ in range(30)]
    for _ in range(25):
        changed = base.split()
        for at in rng.sample(range(len(changed)), rng.randint(1, 5)):
            changed[at] = rng.choice(words)
        texts.append(" ".join(changed))
    texts += [prose(30) + "\n" + passage + "\n" + prose(rng.randint(5, 60)) for _ in range(10)]
    return texts + [base, base, base.upper(), None, "", "  \n ", "one", "one", "a b c", "\x00 é ü 中文", "x" * 20000, "again " * 300]


@pytest.fixture(scope="module")
def texts():
    return _made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, t, "en", "s", None, "x", "y", 1) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for row in rows:
        words = WORD.findall(_lower(row.text or ""))
        sets.append({tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 75 * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = defaultdict(lambda: 10**9)
    for row, g in zip(rows, group):
        first[g] = min(first[g], row.doc_id)
    expected = sorted((r.doc_id, len(s), first[g] if s else r.doc_id) for r, s, g in zip(rows, sets, group))
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == expected
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({d for d, _, c in expected if d == c})


def test_a_pair_is_joined_once_however_many_tokens_it_shares(spark):
    keys = spark.range(1, 21).withColumnRenamed("id", "key")
    classes = keys.selectExpr("key", *(f"0L as {c}" for c in near_duplicates.SKETCH)).cache()
    tokens = keys.selectExpr("key", "2L least", "146L size", "key component", "posexplode(sequence(100L, 111L)) as (place, token)").cache()
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = near_duplicates._apart(tokens, classes, 75)
        assert sorted(map(tuple, found.collect())) == [(a, b) for a in range(1, 21) for b in range(1, a)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)

    def joined(node) -> int:
        own = node.metrics().apply("numOutputRows").value() if "Join" in node.nodeName() and "token" in node.leftKeys().toString() else 0
        return own + sum(joined(node.children().apply(n)) for n in range(node.children().size()))

    assert joined(found._jdf.queryExecution().executedPlan()) == 20 * 19 // 2


@pytest.mark.parametrize("size", [35, 12])
def test_repeated_passages_match_counted_windows(docs, size):
    rows = docs.select("doc_id", "text").collect()
    words = [WORD.findall(r.text or "") for r in rows]
    seen = Counter(tuple(w[n:n + size]) for w in words for n in range(len(w) - size + 1))
    expected = []
    for row, own in zip(rows, words):
        gone = {m for n in range(len(own) - size + 1) if seen[tuple(own[n:n + size])] > 1 for m in range(n, n + size)}
        left = " ".join(w for n, w in enumerate(own) if n not in gone)
        expected.append((row.doc_id, len(own), len(gone), hashlib.sha256(left.encode()).hexdigest(), left))
    assert sorted(map(tuple, repeated_passages.remove_repeats(docs, size, with_text=True).collect())) == sorted(expected)


def test_contamination_matches_plain_search_in_one_or_more_blocks(spark, docs, texts):
    items = [("i1", " ".join(texts[2].split()[:14]) if len(texts[2].split()) > 14 else texts[3]), ("i2", "One!"), ("i3", None), (None, texts[31])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t or ""))
    expected = []
    for row in docs.collect():
        own, hit, found = split(row.text), set(), set()
        for item, text in items:
            words = split(text)
            size = min(10, len(words))
            wanted = {tuple(words[n:n + size]) for n in range(len(words) - size + 1)} if words else set()
            for n in range(len(own) - size + 1):
                if tuple(own[n:n + size]) in wanted:
                    hit |= set(range(n, n + size))
                    found |= {item} - {None}
        expected.append((row.doc_id, len(own), len(hit), sorted(found)))
    for block_chars in (10**9, 200):
        got = decontamination.find_contamination(docs, benchmark, block_chars=block_chars)
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()) == sorted(expected)
    clean = decontamination.remove_contamination(docs, benchmark, remove="spans")
    assert clean.count() == docs.count()
    assert decontamination.remove_contamination(docs, benchmark).count() == sum(not e[2] for e in expected)


def test_token_ids_stay_out_of_python_while_they_are_placed(spark, capsys):
    pieces = spark.createDataFrame([("a", 0, 0, 3, 7, [5, 6, 0])], "doc_id string, piece int, start long, length long, ids_crc32 long, ids array<int>")
    placed = packing.pack(pieces, size=8)
    placed.explain("formatted")
    assert "MapInArrow" not in capsys.readouterr().out
    assert [r.asDict() for r in placed.collect()] == [{**pieces.first().asDict(), "sequence_id": 0, "offset": 0}]


def test_packing_is_gapless_and_gives_the_same_ids(docs):
    import os
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, size=256, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r["ids"]))
        sequences[r.sequence_id].append((r.offset, r.length))
    for row in docs.dropDuplicates(["doc_id"]).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        own = [x for _, part in sorted(pieces[row.doc_id], key=lambda p: p[0]) for x in part]
        assert own == ids * (len(own) // len(ids)) or row.doc_id == 0
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0 and sum(n for _, n in places) <= 256
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 256 + 1


def test_pipeline_ends_with_the_token_ids(spark, docs):
    rows = corpus_pipeline.packing(spark, docs.limit(3), "").collect()
    assert rows and all(len(r["ids"]) == r.length for r in rows)


def test_fullest_combination_is_the_best_of_all():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(5)}
        room, sums = rng.randint(1, 60), {0}
        for length, times in counts.items():
            sums = {s + length * n for s in sums for n in range(times + 1)}
        found = packing.fullest(counts, room)
        assert all(n <= counts[length] for length, n in found.items())
        assert sum(length * n for length, n in found.items()) == max(s for s in sums if s <= room)


def test_personal_data_rules_match_the_plain_patterns():
    def plain(text):
        out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[ -]", "", m[0])
            if 13 <= len(digits) <= 19 and personal_data.luhn(digits):
                out.append(("card", *m.span()))
        return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]

    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices("aA0.@-_ +().1", k=rng.randint(1, 30)))
        assert personal_data.rule_spans(text) == plain(text)


def test_base_score_matches_word_counts_and_the_model_adds_up(docs):
    rows = docs.select("doc_id", "text").collect()
    words = [WORD.findall(_lower(r.text or "")) + ["\n"] for r in rows]
    counts = Counter(w for own in words for w in own)
    import math
    whole = math.log10(sum(counts.values()) + len(counts) + 1)
    expected = sorted((r.doc_id, len(own), round(sum(math.log10(counts[w] + 1) - whole for w in own), 4)) for r, own in zip(rows, words))
    got = compression_model.score_documents(docs).collect()
    assert sorted((r.doc_id, r.n_tokens, round(r.base_score, 4)) for r in got) == expected
    assert all(r.score < 0 for r in got)


def test_rare_contexts_count_in_a_large_corpus(spark):
    # Made-up texts: over two million bytes of one phrase, and contexts seen once or never.
    import math
    texts = [("over and over again " * 500, True)] * 220 + [("a quick brown fox jumps", True), ("a quick brown dog, quizzed", False)]
    seen = defaultdict(Counter)
    padded = lambda text: b"\xff" * 5 + text.encode() + b"\xff"
    for (text, learnt), times in Counter(texts).items():
        for at in range(5, len(padded(text)) if learnt else 0):
            for order in range(6):
                seen[padded(text)[at - order:at]][padded(text)[at]] += times

    def plain(text):
        total, data = 0.0, padded(text)
        for at in range(5, len(data)):
            excluded = set()
            for order in range(5, -1, -1):
                offered = seen.get(data[at - order:at])
                if offered:
                    whole = sum(n for byte, n in offered.items() if byte not in excluded) + len(offered)
                    total += math.log10(offered.get(data[at], len(offered)) / whole)
                    if data[at] in offered:
                        break
                    excluded = set(offered)
            else:
                total -= math.log10(256 - len(excluded))
        return total

    df = spark.createDataFrame([(n, *row) for n, row in enumerate(texts)], "doc_id long, text string, learnt boolean")
    got = {r.doc_id: r.score for r in compression_model.score_documents(df.drop("learnt"), "doc_id < 221").collect()}
    assert all(got[n] == pytest.approx(plain(texts[n][0])) for n in (0, 220, 221))


def test_main_text_keeps_the_article_only(spark):
    # A made-up page with the parts that must go.
    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><header>Top</header><nav><a>Home</a></nav>"
            "<article><h1>A &amp; B</h1><p>One <b>two</b>\n three<p>Four<br>five<aside>Side</aside><div class='comments'><p>Me too</div></article>"
            "<div class=\"cookie-notice\">OK?</div><form>Send</form><footer>End</footer></body></html>")
    df = spark.createDataFrame([(1, "http://h.example/a", page), (2, None, None), (3, "x", "<p>open <")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract(df).collect()}
    assert got[1] == "A & B\nOne two three\nFour five" and got[2] == ""


def test_names_of_the_layout_do_not_hide_the_article():
    # Made-up pages whose layout is named after what stands beside the article.
    for page in ("<body class='has-sidebar'><article><p>Text</p></article></body>",
                 "<div class='right-sidebar'><article>Text</article></div><div class='sidebar'>Links</div>",
                 "<div class='comments-open'><div>Text</div></div>",
                 "<main class='no-sidebar'>Text<div class='comments'><article>Me too</article></div></main>"):
        assert [text for text, _, purpose in main_text.read_blocks(page) if purpose != "noise"] == ["Text"]


def test_main_text_keeps_articles_without_an_article_element(spark):
    # Made-up pages: one alone on its host, and a host where all share one layout.
    rows = [(0, "http://one.example/", "<div><p>Alone</p></div>")]
    rows += [(n, f"http://many.example/{n}", f"<div><p>Text {n}</p></div>") for n in range(1, 13)]
    got = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {0: "Alone"} | {n: f"Text {n}" for n in range(1, 13)}


def test_main_text_cuts_what_all_pages_of_a_host_repeat_at_any_depth(spark):
    # Made-up pages with a menu beside the text in one wrapper, and a plug in the article.
    page = "<div><ul><li>Home<li>News</ul><article><p>Text {}</p><div><p>Read more of us</p></div></article></div>"
    rows = [(n, f"http://many.example/{n}", page.format(n)) for n in range(12)]
    rows += [(n, f"http://copies.example/{n}", page.format(0)) for n in range(12, 24)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[n] == f"Text {n}" for n in range(12))
    assert all("Text 0" in got[n] for n in range(12, 24))


def test_languages_are_told_apart(spark):
    # Made-up sentences of two languages.
    texts = [("the cat and the dog went to the house with this thing " * n, "en") for n in range(1, 9)]
    texts += [("der hund und die katze sind nicht in dem haus gegangen " * n, "de") for n in range(1, 9)]
    model = language.learn(spark.createDataFrame(texts, "text string, lang string"))
    odd = spark.createDataFrame([(1, "the dog and this house"), (2, "die katze und der hund"), (3, None), (4, "12 !?")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(odd, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_quality_rules_keep_prose_and_drop_menus(spark):
    prose = ("The rain stopped early and people went out again.\nA baker on the corner sold warm bread to children.\n"
             "Later that evening, nobody could say who had left the gate open.")
    rows = [(1, prose + "\nHome | News | Sport | Contact"), (2, "Home | News | Sport | Contact | " * 10), (3, None), (4, "Too short.")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality_rules.judge_quality(df).collect()} == {1: True, 2: False, 3: False, 4: False}
    assert [r.text for r in quality_rules.clean_documents(df).collect()] == [prose]


def test_empty_tables_give_empty_results(spark, empty):
    labels, items = (spark.createDataFrame([], s) for s in ("doc_id long, quality int", "item_id string, text string"))
    results = [near_duplicates.near_duplicates(empty), near_duplicates.without_near_duplicates(empty), repeated_passages.remove_repeats(empty),
               decontamination.find_contamination(empty, items), packing.pack_documents(empty), quality_rules.judge_quality(empty),
               personal_data.find_personal_data(empty, personal_data.train(empty)), compression_model.score_documents(empty),
               language.identify(empty, language.learn(empty)), quality_classifier.score_quality(empty, quality_classifier.train(empty, labels)),
               main_text.extract(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert [r.count() for r in results] == [0] * len(results)
