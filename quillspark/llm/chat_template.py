"""A small template language for chat formats, compiled to Python closures.

Templates look like those that chat models ship with::

    {% for m in messages %}<turn>{{ m.role | escape }}: {% if m.role == "assistant" %}
    {% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text }}{% endif %}{% endfor %}

There are ``for``, ``if``/``elif``/``else``, ``set`` and ``generation`` blocks.
Expressions have strings, integers, ``true``, ``false``, ``none``, names, fields
(``m.role``), ``loop.index``, ``loop.first`` and ``loop.last``, comparisons,
``in``, ``and``, ``or``, ``not``, joining with ``+`` and filters.  Nothing else
can be reached: no calls, no Python attributes, no imports.

A template is parsed into a syntax tree, constant parts are computed once, and
each node becomes a closure.  Rendering is lazy in both directions: it reads
one message ahead and yields text as it goes, so a conversation may be longer
than memory.  ``START`` and ``END`` are yielded around generated text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

START, END = object(), object()

_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_WORDS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|<=|>=|[<>+|().]))""")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass(frozen=True)
class Node:
    """A node of the syntax tree: its kind, a value and the nodes below it."""

    kind: str
    value: object = None
    parts: tuple = ()


_COMPARE: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b, ">": lambda a, b: a > b,
    "<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b, "in": lambda a, b: a in b,
}


def _text(value: object) -> str:
    return "" if value is None else str(value)


class _Expression:
    """Recursive descent over the words of one expression."""

    def __init__(self, source: str):
        self.words, at = [], 0
        source = source.rstrip()
        while at < len(source):
            found = _WORDS.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.words.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.at = 0

    def take(self, *values: str) -> str | None:
        """The next word if it is one of ``values``, and not a string."""
        if self.at < len(self.words):
            kind, word = self.words[self.at]
            if kind != 1 and word in values:
                self.at += 1
                return word
        return None

    def name(self) -> str:
        if self.at == len(self.words) or self.words[self.at][0] != 3:
            raise TemplateError("a name is missing")
        self.at += 1
        return self.words[self.at - 1][1]

    def whole(self) -> Node:
        node = self.either()
        if self.at < len(self.words):
            raise TemplateError(f"unexpected {self.words[self.at][1]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", None, (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", None, (node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", None, (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.joined()
        while sign := self.take(*_COMPARE):
            node = Node("compare", sign, (node, self.joined()))
        return node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("join", None, (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.single()
        while sign := self.take("|", "."):
            node = Node("filter" if sign == "|" else "field", self.name(), (node,))
        return node

    def single(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a closing parenthesis is missing")
            return node
        if self.at == len(self.words):
            raise TemplateError("an expression ends too early")
        kind, word = self.words[self.at]
        self.at += 1
        if kind == 1:
            return Node("constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), word[1:-1], flags=re.DOTALL))
        if kind == 2:
            return Node("constant", int(word))
        constants = {"true": True, "false": False, "none": None}
        if word in constants:
            return Node("constant", constants[word])
        if kind != 3:
            raise TemplateError(f"unexpected {word!r}")
        return Node("name", word)


class _Blocks:
    """Text and tags of a template as a tree."""

    def __init__(self, source: str):
        self.pieces, self.at = [x for x in _TAGS.split(source) if x], 0

    def until(self, *ends: str) -> tuple[Node, str, str]:
        """Nodes up to a tag that starts with one of ``ends``; that tag's first word and the rest of it."""
        nodes = []
        while self.at < len(self.pieces):
            piece = self.pieces[self.at]
            self.at += 1
            if piece.startswith("{{"):
                nodes.append(Node("output", None, (_Expression(piece[2:-2]).whole(),)))
            elif piece.startswith("{%"):
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in ends:
                    return Node("sequence", None, tuple(nodes)), word, rest
                nodes.append(self.block(word, rest))
            else:
                nodes.append(Node("text", piece))
        if "" not in ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return Node("sequence", None, tuple(nodes)), "", ""

    def block(self, word: str, rest: str) -> Node:
        if word == "for":
            name, sign, items = rest.partition(" in ")
            if not sign or not name.strip().isidentifier():
                raise TemplateError(f"cannot read for {rest!r}")
            return Node("for", name.strip(), (_Expression(items).whole(), self.until("endfor")[0]))
        if word == "if":
            then, end, after = self.until("elif", "else", "endif")
            other = (self.block("if", after) if end == "elif" else
                     self.until("endif")[0] if end == "else" else Node("sequence"))
            return Node("if", None, (_Expression(rest).whole(), then, other))
        if word == "set":
            name, sign, value = rest.partition("=")
            if not sign or not name.strip().isidentifier():
                raise TemplateError(f"cannot read set {rest!r}")
            return Node("set", name.strip(), (_Expression(value).whole(),))
        if word == "generation":
            return Node("generation", None, (self.until("endgeneration")[0],))
        raise TemplateError(f"unknown tag {word!r}")


def fold(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Node:
    """The tree with constant expressions computed, decided branches chosen and neighbouring texts joined."""
    parts = tuple(fold(p, filters) for p in node.parts)
    node = Node(node.kind, node.value, parts)
    constant = bool(parts) and all(p.kind == "constant" for p in parts)
    if node.kind in ("or", "and", "not", "compare", "join", "filter") and constant:
        return Node("constant", _value(node, filters)({}))
    if node.kind == "output" and constant:
        return Node("text", _text(parts[0].value))
    if node.kind == "if" and parts[0].kind == "constant":
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "sequence":
        joined: list[Node] = []
        for part in (x for p in parts for x in (p.parts if p.kind == "sequence" else (p,))):
            if part.kind == "text" and joined and joined[-1].kind == "text":
                joined[-1] = Node("text", joined[-1].value + part.value)
            elif part != Node("text", ""):
                joined.append(part)
        return Node("sequence", None, tuple(joined))
    return node


def _value(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[dict], object]:
    """A closure that computes an expression from the names in reach."""
    below, value = [_value(p, filters) for p in node.parts], node.value
    if node.kind == "constant":
        return lambda names: value
    if node.kind == "name":
        return lambda names: names.get(value)
    first = below[0]
    if node.kind == "field":
        def field(names):
            found = first(names)
            return found.get(value) if isinstance(found, Mapping) else None
        return field
    if node.kind == "filter":
        if value not in filters:
            raise TemplateError(f"unknown filter {value!r}")
        change = filters[value]
        return lambda names: change(_text(first(names)))
    if node.kind == "not":
        return lambda names: not first(names)
    second = below[1]
    if node.kind == "and":
        return lambda names: first(names) and second(names)
    if node.kind == "or":
        return lambda names: first(names) or second(names)
    if node.kind == "join":
        return lambda names: _text(first(names)) + _text(second(names))
    compare = _COMPARE[value]
    return lambda names: compare(first(names), second(names))


def _writer(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[dict], Iterator]:
    """A closure that yields what a block writes."""
    if node.kind == "text":
        return lambda names: iter((node.value,))
    if node.kind == "output":
        value = _value(node.parts[0], filters)
        return lambda names: iter((_text(value(names)),))
    if node.kind == "set":
        new = _value(node.parts[0], filters)

        def assign(names):
            names[node.value] = new(names)
            return iter(())
        return assign
    if node.kind == "generation":
        inner = _writer(node.parts[0], filters)

        def generation(names):
            yield START
            yield from inner(names)
            yield END
        return generation
    if node.kind == "if":
        test, then, other = _value(node.parts[0], filters), *(_writer(p, filters) for p in node.parts[1:])
        return lambda names: (then if test(names) else other)(names)
    if node.kind == "for":
        items, body, end = _value(node.parts[0], filters), _writer(node.parts[1], filters), object()

        def repeat(names):
            rest = iter(items(names) or ())
            item, index = next(rest, end), 0
            while item is not end:
                following = next(rest, end)
                index += 1
                yield from body({**names, node.value: item,
                                 "loop": {"index": index, "first": index == 1, "last": following is end}})
                item = following
        return repeat
    inner = [_writer(p, filters) for p in node.parts]

    def sequence(names):
        for part in inner:
            yield from part(names)
    return sequence


FILTERS: dict[str, Callable[[str], str]] = {"trim": str.strip, "upper": str.upper, "lower": str.lower}


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]] = FILTERS) -> Callable[..., Iterator]:
    """A function of the template's names that yields its text, with START and END around generated parts."""
    tree = fold(_Blocks(source).until("")[0], filters)
    write = _writer(tree, filters)
    return lambda **names: write(names)
