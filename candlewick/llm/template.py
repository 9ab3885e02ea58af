"""A small sandboxed template language, compiled to Python closures.

    {{ expression }}                                   write a value
    {% for m in messages %} ... {% endfor %}           loop; ``loop.first`` and ``loop.last`` are set
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}           text the model is trained to write

Expressions know string and whole-number constants, names, fields (``m.role``), ``+``, ``==``, ``!=``,
``and``, ``or``, ``not``, parentheses and filters (``m.text | escape``). They cannot call or import
anything: a field is a key of a mapping, and a filter is one of the functions given to ``compile_template``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

PIECE = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[|+.()]))""", re.S)
CONTROL = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template is not valid, or names something that does not exist."""


@dataclass
class Rendered:
    """Text written so far and the spans of it, in code points, that came from generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


# Expression nodes: ("const", value), ("name", name), ("field", node, key), ("filter", node, name),
# ("not", node) and (operator, left, right). Statement nodes: ("text", str), ("write", expression),
# ("for", name, expression, body), ("if", [(test, body), ...]) and ("generation", body).

BINARY: dict[str, Callable[[Any, Any], Any]] = {
    "+": lambda a, b: a + b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
}


class _Expression:
    """Recursive descent over the tokens of one expression; each method parses one level of precedence."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        while source[at:].strip():
            m = TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((m.lastindex, m[m.lastindex]))
            at = m.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != 1 and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def name(self) -> str:
        if not self.tokens or self.tokens[0][0] != 3:
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)[1]

    def parse(self) -> tuple:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def either(self) -> tuple:
        node = self.both()
        while self.take("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> tuple:
        node = self.negated()
        while self.take("and"):
            node = ("and", node, self.negated())
        return node

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        node = self.joined()
        while op := self.take("==", "!="):
            node = (op, node, self.joined())
        return node

    def joined(self) -> tuple:
        node = self.filtered()
        while self.take("+"):
            node = ("+", node, self.filtered())
        return node

    def filtered(self) -> tuple:
        node = self.single()
        while op := self.take(".", "|"):
            node = ("field" if op == "." else "filter", node, self.name())
        return node

    def single(self) -> tuple:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a closing parenthesis is missing")
            return node
        if not self.tokens:
            raise TemplateError("an expression is missing")
        kind, text = self.tokens.pop(0)
        if kind == 1:
            return ("const", re.sub(r"\\(.)", lambda m: CONTROL.get(m[1], m[1]), text[1:-1], flags=re.S))
        if kind == 2:
            return ("const", int(text))
        if kind == 3:
            return ("name", text)
        raise TemplateError(f"unexpected {text!r}")


def _statements(pieces: list[tuple[str, str]], ends: tuple[str, ...]) -> tuple[list[tuple], str, str]:
    """Parse up to one of the closing words in ``ends``; returns the nodes, that word and what follows it."""
    body: list[tuple] = []
    while pieces:
        kind, text = pieces.pop(0)
        if kind == "text":
            body.append(("text", text))
            continue
        if kind == "write":
            body.append(("write", _Expression(text).parse()))
            continue
        word, _, rest = text.strip().partition(" ")
        if word in ends:
            return body, word, rest
        if word == "for":
            m = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)
            if not m:
                raise TemplateError(f"cannot read the loop {rest!r}")
            body.append(("for", m[1], _Expression(m[2]).parse(), _statements(pieces, ("endfor",))[0]))
        elif word == "generation":
            body.append(("generation", _statements(pieces, ("endgeneration",))[0]))
        elif word == "if":
            cases, test, closed = [], _Expression(rest).parse(), "if"
            while closed != "endif":
                inner, closed, rest = _statements(pieces, ("endif",) if closed == "else" else ("elif", "else", "endif"))
                cases.append((test, inner))
                test = _Expression(rest).parse() if closed == "elif" else ("const", True)
            body.append(("if", cases))
        else:
            raise TemplateError(f"unknown statement {word!r}")
    if ends:
        raise TemplateError(f"{ends[-1]} is missing")
    return body, "", ""


def parse_template(source: str) -> list[tuple]:
    """The syntax tree of a template."""
    pieces, at = [], 0
    for m in PIECE.finditer(source):
        pieces += [("text", source[at : m.start()]), ("write", m[1]) if m[1] is not None else ("do", m[2])]
        at = m.end()
    return _statements([p for p in [*pieces, ("text", source[at:])] if p[0] != "text" or p[1]], ())[0]


def _fold_value(node: tuple, filters: Mapping[str, Callable]) -> tuple:
    """Work out what does not depend on the data."""
    kind = node[0]
    if kind in ("const", "name"):
        return node
    if kind in ("field", "filter"):
        inner = _fold_value(node[1], filters)
        if kind == "filter" and node[2] not in filters:
            raise TemplateError(f"unknown filter {node[2]!r}")
        return ("const", filters[node[2]](inner[1])) if kind == "filter" and inner[0] == "const" else (kind, inner, node[2])
    parts = [_fold_value(x, filters) for x in node[1:]]
    if all(x[0] == "const" for x in parts):
        return ("const", _value((kind, *parts), filters)({}))
    return (kind, *parts)


def fold(body: list[tuple], filters: Mapping[str, Callable]) -> list[tuple]:
    """Constant expressions become text, neighbouring texts one text, and branches never taken go."""
    out: list[tuple] = []
    for node in body:
        if node[0] == "write":
            value = _fold_value(node[1], filters)
            node = ("text", str(value[1])) if value[0] == "const" else ("write", value)
        elif node[0] == "for":
            node = ("for", node[1], _fold_value(node[2], filters), fold(node[3], filters))
        elif node[0] == "generation":
            node = ("generation", fold(node[1], filters))
        elif node[0] == "if":
            cases = [(_fold_value(test, filters), inner) for test, inner in node[1]]
            cases = [(test, inner) for test, inner in cases if test[0] != "const" or test[1]]
            sure = next((i for i, (test, _) in enumerate(cases) if test[0] == "const"), len(cases))
            cases = cases[: sure + 1]
            if sure == 0:
                added = fold(cases[0][1], filters) if cases else []
            else:
                added = [("if", [(test, fold(inner, filters)) for test, inner in cases])]
            for x in added:
                _add(out, x)
            continue
        _add(out, node)
    return out


def _add(out: list[tuple], node: tuple) -> None:
    if node[0] == "text" and out and out[-1][0] == "text":
        out[-1] = ("text", out[-1][1] + node[1])
    else:
        out.append(node)


def _value(node: tuple, filters: Mapping[str, Callable]) -> Callable[[Mapping], Any]:
    """A closure that works out an expression for the names in scope."""
    kind = node[0]
    if kind == "const":
        return lambda scope, value=node[1]: value
    if kind == "name":

        def name(scope, key=node[1]):
            if key not in scope:
                raise TemplateError(f"unknown name {key!r}")
            return scope[key]

        return name
    inner = _value(node[1], filters)
    if kind == "field":

        def of_mapping(scope, key=node[2]):
            value = inner(scope)
            if not isinstance(value, Mapping) or key not in value:
                raise TemplateError(f"no field {key!r}")
            return value[key]

        return of_mapping
    if kind == "filter":
        return lambda scope, f=filters[node[2]]: f(inner(scope))
    if kind == "not":
        return lambda scope: not inner(scope)
    other = _value(node[2], filters)
    if kind == "and":
        return lambda scope: inner(scope) and other(scope)
    if kind == "or":
        return lambda scope: inner(scope) or other(scope)
    return lambda scope, f=BINARY[kind]: f(inner(scope), other(scope))


def _writer(body: list[tuple], filters: Mapping[str, Callable]) -> Callable[[dict, Rendered], None]:
    """A closure that writes a list of statements."""
    steps = [_step(node, filters) for node in body]

    def write(scope: dict, out: Rendered) -> None:
        for step in steps:
            step(scope, out)

    return write


def _step(node: tuple, filters: Mapping[str, Callable]) -> Callable[[dict, Rendered], None]:
    kind = node[0]
    if kind == "text":
        return lambda scope, out, text=node[1]: out.write(text)
    if kind == "write":
        return lambda scope, out, value=_value(node[1], filters): out.write(str(value(scope)))
    if kind == "generation":
        inner = _writer(node[1], filters)

        def generation(scope, out):
            start = out.length
            inner(scope, out)
            out.spans.append((start, out.length))

        return generation
    if kind == "for":
        items, inner = _value(node[2], filters), _writer(node[3], filters)

        def loop(scope, out, name=node[1]):
            rows = items(scope)
            for i, row in enumerate(rows):
                inner({**scope, name: row, "loop": {"first": i == 0, "last": i == len(rows) - 1}}, out)

        return loop
    cases = [(_value(test, filters), _writer(inner, filters)) for test, inner in node[1]]

    def choose(scope, out):
        for test, inner in cases:
            if test(scope):
                return inner(scope, out)

    return choose


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """``render(**names) -> (text, generation spans in code points)`` for a template."""
    filters = filters or {}
    write = _writer(fold(parse_template(source), filters), filters)

    def render(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Rendered()
        write(names, out)
        return "".join(out.parts), out.spans

    return render
