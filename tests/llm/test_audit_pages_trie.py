"""Filter audit, page texts and conversation trie against brute force.

All texts, pages and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from wordtide.llm import filter_audit, list_ranking, main_text, prefix_trie

WORD = re.compile("[^\x20\x09-\x0D]+")


def test_audit_equals_running_the_filters_in_each_order(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    texts = [None, "", "A B", "few words #", " ".join(word() for _ in range(60)), "\x0b".join(["same"] * 60)]
    texts += [" ".join(pick.choices([word(), word().upper(), "x$", "y"] + [word() for _ in range(n)], k=n + 40))
              for n in range(1, 60, 3)]
    texts += texts[:9]
    rows = [(i, t, pick.choice(["a", "b", "", None]), "k", 1) for i, t in enumerate(texts)] + [(None, "", "a", "k", 1)]
    labels = {i: (pick.choice([0, 1, None]), pick.choice([0, 1, None])) for i in range(0, len(texts), 2)}
    got = filter_audit.filter_audit(
        spark.createDataFrame(rows, "doc_id long, text string, source string, part string, mask int").repartition(3),
        spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"))

    first, judged = {}, []
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {letter for letter, bad in zip("ABCD", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search(r"[#$%&*|]", text))) if bad}
        fails |= {"E"} if text in first else set()
        first.setdefault(text, doc_id)
        judged.append((source or "", fails, *(x == 1 for x in labels.get(doc_id, (0, 0)))))
    want, removals = {}, Counter()
    for part in {j[0] for j in judged}:
        mine = [j for j in judged if j[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [j for j in left if letter in j[1]]
                left = [j for j in left if letter not in j[1]]
                removals[part, letter] += len(gone)
                want[part, order, step] = (
                    len(left), len(gone), sum(letter in j[1] for j in mine) - len(gone),
                    sum(j[1] == {letter} for j in mine), sum(j[2] for j in gone), sum(j[3] for j in gone))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == {
        key: (*counts, removals[key[0], key[1][key[2] - 1]]) for key, counts in want.items()}


def site(host: str, n: int, pick: random.Random) -> list[tuple[str, str, list[str]]]:
    """Pages without any telling names: what is template shows only by comparing them."""
    words = lambda k: " ".join("".join(pick.choices("abcdefgh", k=4)) for _ in range(k))
    out = []
    for i in range(n):
        blocks = [words(pick.randint(5, 40)) for _ in range(pick.randint(1, 6))]
        out.append((f"https://{host}/{i}", "<body><div class=top><span>Site &amp; Co</span></div>"
                    f"<ul><li>Home<li>News<li>About</ul><div class=x{i}>" + "".join(f"<p>{b}" for b in blocks)
                    + "</div><div class=low>All rights kept.</div>", blocks))
    return out


def test_unnamed_templates_are_found_by_comparing_pages(spark):
    pages = site("a.example.com", 40, random.Random(1))
    copies = [pages[0]] * 30                      # crawled often, yet no template
    alone = [("https://b.example.com/", "<div>Top</div><main><p>One<br>two</p></main><div>End</div>", ["One two"]),
             (None, "<p>No site</p>", ["No site"]), ("https://a.example.com/n", None, []),
             ("https://a.example.com/e", "", [])]
    rows = [(i, url, html, "x", 1) for i, (url, html, _) in enumerate(pages + copies + alone)]
    got = main_text.main_text(spark.createDataFrame(
        rows, "page_id long, url string, html string, host string, low int").repartition(4)).collect()
    for r in got:
        assert r.text == "\n".join((pages + copies + alone)[r.page_id][2]), r.url
        assert r.n_chars == len(r.text)
        assert (r.n_template_chars > 0) == (r.page_id < 70)


@pytest.mark.parametrize(("html", "text"), [
    ("<p>a&amp;amp; b&nbsp;&#x41;\n c</p>x < y", ["a&amp; b A c", "x < y"]),
    ("<header>Site</header><article><header><h1>Title</h1></header><p>Text<aside>More</aside></article>",
     ["Title", "Text"]),
    ("<form><article>In<button>Send</button></article><p>Out</form>", ["In"]),
    ("<article>A<section class='post-comments'><article>Nice!</article></section></article>", ["A"]),
    ("<div class='has-sidebar'><p title='a>b'>Kept</p></div><div id=cookie-bar>Cookies</div>", ["Kept"]),
    ("<script>var t='</p>';</script><style>p{}</style><!-- <p>no --><td>1<td>2</ul>3", ["1", "2", "3"]),
    ("<p>cut <b>off", ["cut off"]), ("<p class='x>y'>z<p class=\"", ["z"]), ("", []),
])
def test_blocks_of_a_page(html, text):
    assert main_text.main_blocks(html, None)[0] == text


@pytest.mark.parametrize("last_links", [20_000, 3])        # one walk, or many rounds
def test_trie_equals_brute_force(spark, monkeypatch, last_links):
    monkeypatch.setattr(list_ranking, "LAST_LINKS", last_links)
    pick = random.Random(3)
    talks = {i: [(pick.choice(["user", None]), pick.choice(["hello there", "what now", "", None]))
                 for _ in range(pick.randint(1, 5))] for i in range(5, 60)}
    talks |= {100: talks[5], 101: [("user", "x y")] * 40}
    rows = [(i, None if t == 0 else t, role, text, "n") for i, talk in talks.items()
            for t, (role, text) in enumerate(talk)] + [(None, 1, "user", "left out", "n")]
    everyone = [*talks, 200, 201]                 # two without turns
    got = prefix_trie.prefix_trie(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string").repartition(3),
        spark.createDataFrame([(i,) for i in everyone * 2], "conv_id long")).collect()
    clean = {i: [(role or "", text or "") for role, text in talks.get(i, [])] for i in everyone}
    members, children = defaultdict(list), defaultdict(list)
    for i in sorted(clean):
        for depth in range(len(clean[i]) + 1):
            members[tuple(clean[i][:depth])].append(i)
    leaves, saved, want = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (
            (len(own) - 1) * len(WORD.findall(node[-1][1])) if node else 0)
        if node:
            children[node[:-1]].append(node)
        ends = ",".join(str(i) for i in own if len(clean[i]) == len(node))
        want[own[0], len(node)] = (members[node[:-1]][0] if node else None, len(own), len(children[node]),
                                   leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
    assert len(got) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in got} == want


def test_nothing_comes_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_audit(docs, labels).count() == 0
    assert main_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0
    assert prefix_trie.prefix_trie(turns, spark.range(3).select(F.col("id").alias("conv_id"))).count() == 1
