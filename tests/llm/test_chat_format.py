"""Chat templates and formatted conversations; all turns are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quillspark.llm import chat_format as cf
from quillspark.llm.chat_template import END, START, TemplateError, _Blocks, compile_template, fold


def render(source, **names):
    return "".join("[" if x is START else "]" if x is END else x for x in compile_template(source)(**names))


def test_blocks_expressions_and_filters():
    source = ("{% set mark = '#' + 1 %}{% for m in ms %}{{ mark }}{{ loop.index }}{% if loop.first %}first"
              "{% elif m.role in 'user' and not loop.last %}middle{% else %}last{% endif %} {{ m.text | trim | upper }};"
              "{% endfor %}{{ missing }}{{ m.none.deeper }}")
    ms = [{"role": "user", "text": " a "}, {"role": "user", "text": "b"}, {"role": "user", "text": None}]
    assert render(source, ms=ms) == "#11first A;#12middle B;#13last ;"


def test_generation_is_marked():
    assert render("a{% generation %}{{ x }}{% endgeneration %}b", x="said") == "a[said]b"


def test_constants_are_folded():
    tree = fold(_Blocks("a{{ 'b' + 'c' | upper }}{% if 1 == 1 %}d{% else %}e{% endif %}").until("")[0], {"upper": str.upper})
    assert [(n.kind, n.value) for n in tree.parts] == [("text", "abCd")]


@pytest.mark.parametrize("source", ["{% for x %}{% endfor %}", "{% if a %}", "{{ a b }}", "{{ (a }}", "{{ }}", "{% import os %}",
                                    "{{ a | nothing }}", "{{ a.__class__() }}", "{{ 'a }}"])
def test_bad_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_python_attributes_cannot_be_reached():
    assert render("{{ x.__class__ }}{{ x.upper }}", x="text") == ""


@given(st.lists(st.tuples(*[st.text(alphabet="<>\\/turnsay \n{é", max_size=30)] * 2), max_size=5), st.integers(1, 40))
def test_any_turns_come_back(turns, limit):
    write = compile_template(cf.TURNS_TEMPLATE, {"escape": cf.escape})
    turns += [("assistant", r"<turn> <\turn> </turn>"), ("user", "<")]
    messages = [{"role": r, "text": t} for r, t in turns]
    found = list(cf.parts(write(messages=messages), limit))
    assert list(cf.read_turns(t for t, _ in found)) == turns
    learned = [cf.unescape(t[a:b]) for t, spans in found for a, b in spans]
    assert learned == [t for r, t in turns if r == "assistant"]


def test_digests_match_turns(spark, monkeypatch):
    rows = [(1, 2, "assistant", "b </turn>", "x"), (1, 1, "user", "a", "x"), (2, 1, None, None, "x"), (None, None, "user", "", "x"),
            (1, 2, "assistant", "b </turn>", "x"), (3, 1, "assistant", "long " * 300_000, "x"), (3, 2, "assistant", "é", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    found = {r["conv_id"]: r for r in cf.conversation_digests(cf.format_conversations(turns)).collect()}
    assert len(found) == 4
    for conv_id, row in found.items():
        own = sorted(((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv_id))
        text, learned = "".join(f"{r}\n{t}\n" for _, r, t in own), "".join(t for _, r, t in own if r == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(learned))
        assert row["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert cf.conversation_digests(cf.format_conversations(turns.where("false"))).collect() == []
