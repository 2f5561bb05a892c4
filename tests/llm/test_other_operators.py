"""Pages, archives, chats, embeddings and shards against plain versions; all contents are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from base64 import b32encode
from collections import Counter, defaultdict
from itertools import product
from time import perf_counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinesync.llm import chat
from cinesync.llm.embedding_links import near_duplicate_vectors
from cinesync.llm.html_text import TAG_COST, extract_main_text, main_text, pieces
from cinesync.llm.sharding import shard_documents
from cinesync.llm.warc import page_of, read_archives, sha1_base32, write_archives
from tests.llm.conftest import sentence

PAGE = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home page</a></li></ul></nav>"
        "<div class='ad'>Buy now {0}</div>{1}<footer>&copy; all of us {0}</footer></body></html>")


def test_main_text_leaves_out_everything_else(spark):
    article = "<h1>A &amp; B</h1><p>One <b>two</b>\n three<br>four.<!-- no --></p><p>{}</p>"
    inside = ("<article>" + article + "<aside>Aside words here</aside><form>Your name <button>Send</button></form><p>End</p>"
              "<div class=\"reader comments\"><p>First comment!</p></div></article>")
    rows = [(i, f"u{i}", PAGE.format(sentence(12, i), "<article>" + article.format(sentence(3 + i, 50 + i)) + "</article>"), "clash")
            for i in range(30)]
    rows += [(100, None, PAGE.format("x", inside.format("Body")), None), (101, "u", None, None), (102, "u", "", None),
             (102, "u", "", None), (103, "u", PAGE.format(sentence(30, 1), "<div>" + article.format(sentence(60, 9)) + "</div>"), None),
             (None, "u", "plain words &lt;only", None), (104, "u", "<<<p>&amp", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    head = "A & B\n\nOne two three four.\n\n"
    assert {i: got[i] for i in range(30)} == {i: head + sentence(3 + i, 50 + i) for i in range(30)}
    assert got[100] == head + "Body\n\nEnd" and got[101] == got[102] == "" and got[103] == head + sentence(60, 9)
    assert got[None] == "plain words <only" and got[104] == "<<\n\n&"
    assert extract_main_text(pages).count() == len(rows) and extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize(("inner", "text"), [
    ("<p>{0}</p><ul><li>one item</li><li>two</li><li>three</li></ul><p>End</p>", "{0}\n\none item\n\ntwo\n\nthree\n\nEnd"),
    ("<p>{0}</p><div class=ad><p>Buy</p><p>now</p></div><p>End</p>", "{0}\n\nEnd"), ("<p>Tiny</p>", "Tiny")])
def test_lists_adverts_and_short_articles_keep_their_text(inner, text):
    learnt = {"<li": 0.0, "li": 0.0, "<p": 1.0, "p": 1.0, "<div.ad": 0.0}
    header = "<header><p>The best news in town</p></header>"
    assert main_text(PAGE.format("", f"{header}<article>{inner.format(sentence(20, 1))}</article>"), learnt) == text.format(sentence(20, 1))


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar"><article>{0}</article></body>', "<body><form>{1}<article>{0}</article></form></body>",
    '<body><div class="content no-sidebar">{1}<article>{0}</article></div></body>', "<body><form>{1}<div>{0}</div></form></body>",
    '<body><div class="content no-sidebar">{0}</div>{1}</body>', '<body class="has-sidebar">{1}<div>{0}</div></body>',
    '<body>{1}<main class="share"><div id="with-ads">{0}</div></main></body>',
    '<body><div>{0}</div><div class="related"><article><p>A teaser</p></article></div></body>',
    '<body><article>{0}<article class="comment"><p>I agree</p></article></article></body>'])
def test_an_element_around_the_article_never_hides_it(page):
    text = sentence(40, 3)
    menu = "<nav><p>" + sentence(90, 4) + "</p></nav><div class=menu>" + f"<a href=/>{sentence(5, 5)}</a>" * 20 + "</div>"
    assert main_text(page.format(f"<p>{text}</p>", menu), {}) == text


def test_rare_elements_of_marked_pages_count_among_thousands_of_others(spark):
    names = ["".join(name) for name in product("abcdefghijklmnopqr", repeat=3)]
    page = "<body><div class=masthead>" + sentence(30, 1) + "</div>{}</body>"
    marked = page.format("<article>" + "<p>x</p>".join(f"<div class=z{n}>{n}</div>" for n in names) + "</article>")
    rows = [(0, marked)] + [(i, marked.replace("masthead", "top")) for i in (1, 2)] + [(3, page.format(f"<p>{sentence(40, 2)}</p>"))]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert got[3] == sentence(40, 2)


@pytest.mark.parametrize(("inner", "text"), [
    ('<p>A<svg class="i"/> b</p><p>c</p>', "A b\n\nc"), ('<p>A</p><svg class="i"><text>no</text></svg><p>c</p>', "A\n\nc"),
    ('<p title="a > b">Hello</p>', "Hello"), ("<p data-x='<b>' title=it's>Hello isn't</p>", "Hello isn't"), ('<p>5" = 4 > 3</p>', '5" = 4 > 3'),
    ('<div class="header"><p>no</p></div><p>c</p>', "c"), ('<p>c</p><div class="cookiebar">no</div>', "c"),
    ('<p>c</p><ul class="commentlist"><li>no</li></ul>', "c"), ('<header class="entry"><h1>Title</h1></header><p>c</p>', "Title\n\nc")])
def test_markup_and_asides_inside_an_article_are_left_out(inner, text):
    body = sentence(30, 7)
    assert main_text(f"<html><body><article>{inner}<p>{body}</p></article></body></html>", {}) == f"{text}\n\n{body}"


@pytest.mark.parametrize("part", ["<div>", "</span></td>", "<", "<a", "<a ='", '<a ="', "<!--", "<svg ", "<p>x</i", "a=\"'<b "])
def test_time_grows_with_the_length_of_a_page(part):
    for page in (part * 40_000, "<" + part[1:] * 40_000, "<div>" * 20_000 + part * 20_000 + "</b-x>" * 20_000 + ">"):
        start = perf_counter()
        main_text(page, {})
        assert perf_counter() - start < 3


def test_the_scan_finds_the_best_of_all_stretches():
    chance = random.Random(5)
    shares = {"p": 0.9, "<p": 0.9, "div": 0.2, "<div": 0.6, "/div": 0.5, "</div": 0.6, "</p": 0.9, "td": 0.7, "<td": 0.8, "</td": 0.8}
    for _ in range(200):
        names = chance.choices(["p", "div", "td"], k=8)
        page = "".join(f"<{n}>{sentence(chance.randint(0, 12), chance.random())}</{n}>" for n in names)
        parts = pieces(page)
        scores = [len(p.text.split()) * shares[p.element] ** 2 if p.text is not None else
                  -0.001 - TAG_COST * (1 - shares["<" + p.element]) ** 2 for p in parts]
        a, b = max(((a, b) for a in range(len(parts)) for b in range(a, len(parts) + 1)), key=lambda s: (round(sum(scores[slice(*s)]), 9), -s[0], -s[1]))
        assert main_text(page, shares) == "\n\n".join(p.text for p in parts[a:b] if p.text)


@pytest.mark.parametrize("segment_bytes", [300, 64 << 10])
def test_archives_give_back_every_payload(spark, scratch, segment_bytes):
    odd = "WARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n" * 30
    rows = [(5, "u\r\nX: y", "same", 1), (3, "u", "same", 1), (9, None, "same", 1), (1, "u", None, 1), (2, "u", "", 1), (4, "u", odd, 1),
            (4, "u", odd, 1), (6, "ü", "é🙂" * 30_000, 1), (None, "u", "same", 1), (None, "u", "nameless", 1), (7, "u", "other", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    write_archives(pages, f"{scratch}/archives", segment_bytes=segment_bytes)
    read = read_archives(spark, f"{scratch}/archives").select(
        page_of(F.col("record_id")), "payload_bytes", "payload_digest", "record_type", page_of(F.col("refers_to")), "payload",
        sha1_base32(F.col("payload"))).collect()
    want = []
    for page, _, html, _ in rows:
        body = (html or "").encode()
        first = min((p for p, _, h, _ in rows if (h or "") == (html or "") and p is not None), default=None)
        digest = b32encode(hashlib.sha1(body).digest()).decode()
        want.append((page, len(body), digest, "response", None, body, digest) if first == page else
                    (page, len(body), digest, "revisit", first, None, None))
    assert Counter(map(repr, map(tuple, read))) == Counter(repr((*w[:5], None if w[5] is None else bytearray(w[5]), w[6])) for w in want) \
        or Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in read) == Counter(want)


def test_an_empty_table_makes_an_empty_archive(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_a_lost_segment_fails_the_read(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "x" * 1000)], "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/whole", segment_bytes=400)
    lines = spark.read.text(f"{scratch}/whole", lineSep="WARC/1.1").where("value != ''")
    damaged = lines.where(~F.col("value").contains("Segment-Number: 2")).select(F.concat(F.lit("WARC/1.1"), "value").alias("value"))
    damaged.coalesce(1).write.option("lineSep", "\r\n").text(f"{scratch}/damaged")
    with pytest.raises(Exception, match="do not make up a record"):
        read_archives(spark, f"{scratch}/damaged").collect()


def test_events_fold_into_final_messages(spark):
    events = [(1, 1, "message", "user", "hi"), (1, 2, "message", "assistant", ""), (1, 3, "delta", None, "wro"), (1, 4, "delta", None, "ng"),
              (1, 5, "regenerate", None, None), (1, 6, "delta", None, "rig"), (1, 7, "delta", None, "ht"), (1, 8, "message", "user", "typo"),
              (1, 9, "edit", None, "fixed"), (1, 10, "delta", None, "!"), (2, 1, "delta", "assistant", "late"), (None, 1, "message", "user", "x")]
    got = chat.fold_events(spark.createDataFrame(events[::-1], "conv_id int, seq int, kind string, role string, text string"))
    assert {(r.conv_id, r.message): (r.role, r.text) for r in got.collect()} == {
        (1, 1): ("user", "hi"), (1, 2): ("assistant", "right"), (1, 3): ("user", "fixed!"), (2, 1): ("assistant", "late"), (None, 1): ("user", "x")}


def test_conversations_read_back_equal_what_went_in(spark):
    # Control strings of several chat templates, some of them nested or already escaped.
    hostile = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", "\\", "a\\<|x|>\\\\[INST]", "<<SYS>>x<</SYS>>", "<", "", None,
               "é🙂\n\n", "<start_of_turn>"]
    rows = [(c, t, ["user", "assistant", None][t % 3], text, "x") for c in (1, 2) for t, text in enumerate(hostile[::c] * c)]
    rows += [(3, None, "assistant", "no turn", "x"), (3, 0, "user", "twice", "x"), (3, 0, "user", "twice", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    by = defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        by[conversation].append((-1 if turn is None else turn, role or "", text or ""))
    for row in chat.conversation_digests(table).collect():
        turns = sorted(by[row.conv_id])
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) == (
            len(turns), digest("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(loss), digest(loss))
    rendered = chat.render(chat.fold_events(chat.conversation_events(table))).collect()
    assert len(rendered) == 3
    assert not any(mark in r.formatted for r in rendered for mark in ("[INST]", "</s>", "<<SYS>>", "<start_of_turn>", "<|x|>"))
    assert chat.conversation_digests(table.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_vector_links_equal_cosines_of_all_pairs(spark, block_rows):
    random = np.random.default_rng(0)
    centres = random.normal(size=(15, 16))
    vectors = [(centres[i % 15] + random.normal(size=16) * 0.09 * (i % 7)).astype(np.float32).tolist() for i in range(150)]
    vectors += [vectors[0]] * 20 + [[3 * x for x in vectors[1]]]
    rows = [(i, v, "x") for i, v in enumerate(vectors, 10)]
    odd = [(1, None, "x"), (2, [0.0] * 16, "x"), (3, [1.0, None] + [0.0] * 14, "x"), (4, [float("nan")] * 16, "x"),
           (5, [float("inf")] * 16, "x"), (6, [], "x"), (7, [1.0, 2.0], "x"), (None, vectors[0], "x")]
    got = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, links string"), block_rows=block_rows)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()}
    unit = np.array(vectors, dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(vectors))
    for _ in vectors:
        group = np.where(linked, group[None, :], len(vectors)).min(axis=1)
    want = {i + 10: (int(linked[i].sum()) - 1, int(group[i]) + 10, bool(group[i] == i)) for i in range(len(vectors))}
    assert found == want | {i: (0, i, True) for i in range(1, 8)} | {None: (0, None, True)}
    assert 0 < sum(n for n, _, _ in want.values()) and near_duplicate_vectors(got.limit(0).selectExpr("vec_id", "array(1.0f) as embedding")).count() == 0


def test_shards_are_near_equal_and_numbered_without_gaps(spark, documents, texts, no_documents, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for shards in (8, 3, 1):
        rows = shard_documents(docs, shards).collect()
        sizes, slots = Counter(), defaultdict(list)
        for r in rows:
            sizes[r.shard] += r["size"]
            slots[r.shard].append(r.slot)
        assert len(rows) == docs.count() and len(sizes) == shards and max(sizes.values()) < 1.15 * min(sizes.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    odd = shard_documents(documents, target_bytes=40_000).collect()
    assert Counter((r.doc_id, r["size"]) for r in odd) == Counter((i, len((t or "").encode()) + 1) for i, t in texts)
    assert shard_documents(no_documents, 4).count() == 0


def test_a_text_of_half_the_rows_is_divided(spark):
    rows = [(i, "same words" if i % 2 else sentence(2, i)) for i in range(4000)]
    sizes = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).groupBy("shard").sum("size").collect()
    assert len(sizes) == 4 and max(r[1] for r in sizes) < 1.1 * min(r[1] for r in sizes)
