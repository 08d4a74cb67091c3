"""A small, safe template language, compiled to Python closures.

``{{ expression }}`` prints a value, ``{% for x in y %} ... {% endfor %}`` repeats,
``{% if expression %} ... {% else %} ... {% endif %}`` chooses and
``{% generation %} ... {% endgeneration %}`` marks what a model is to learn to write.
Expressions know names, text and whole-number literals, ``a.b`` (a key of a mapping),
``a | filter``, ``+``, ``==``, ``!=``, ``not``, ``and``, ``or`` and parentheses.

A template has no access to Python: attributes are mapping keys only and filters come
from a given table.  Parsing yields a syntax tree whose constant parts are computed
once; what is left becomes nested closures, so rendering never looks at the tree.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from typing import Any

Filters = Mapping[str, Callable[[Any], Any]]
Piece = tuple[str, bool]  # text, and whether it stands in a generation block

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKEN = re.compile(r"""\s*(?:(?P<text>'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<op>==|!=|[|.()+]))""")
ESCAPED = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template can't be parsed, or asks for something that isn't there."""


class _Expression:
    """Parses one expression into ("const", value), ("name", n), or an operation on such nodes."""

    def __init__(self, source: str, filters: Filters):
        self.source, self.filters, self.tokens, at = source, filters, [], 0
        while source[at:].strip():
            m = TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"unexpected {source[at:].strip()[:10]!r} in {source.strip()!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()
        self.tokens.append(("end", ""))

    def take(self, *values: str) -> str | None:
        if self.tokens[0][1] in values and self.tokens[0][0] in ("op", "name"):
            return self.tokens.pop(0)[1]
        return None

    def parse(self):
        node = self.either()
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source.strip()!r}")
        return node

    def either(self):
        node = self.both()
        while self.take("or"):
            node = fold("or", node, self.both())
        return node

    def both(self):
        node = self.negated()
        while self.take("and"):
            node = fold("and", node, self.negated())
        return node

    def negated(self):
        return fold("not", self.negated()) if self.take("not") else self.compared()

    def compared(self):
        node = self.added()
        while op := self.take("==", "!="):
            node = fold(op, node, self.added())
        return node

    def added(self):
        node = self.filtered()
        while self.take("+"):
            node = fold("+", node, self.filtered())
        return node

    def filtered(self):
        node = self.value()
        while op := self.take(".", "|"):
            kind, name = self.tokens.pop(0)
            if kind != "name" or op == "|" and name not in self.filters:
                raise TemplateError(f"no filter or key {name!r} in {self.source.strip()!r}")
            node = fold("filter", node, ("const", self.filters[name])) if op == "|" else ("key", node, name)
        return node

    def value(self):
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError(f"missing ) in {self.source.strip()!r}")
            return node
        kind, token = self.tokens.pop(0)
        if kind == "text":
            return "const", re.sub(r"\\(.)", lambda m: ESCAPED.get(m[1], m[1]), token[1:-1], flags=re.S)
        if kind == "number":
            return "const", int(token)
        if kind == "name":
            return "name", token
        raise TemplateError(f"incomplete expression {self.source.strip()!r}")


OPERATIONS: dict[str, Callable] = {
    "or": lambda a, b: a or b, "and": lambda a, b: a and b, "not": lambda a: not a, "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b, "+": lambda a, b: a + b, "filter": lambda a, f: f(a),
}


def fold(op: str, *nodes):
    """The operation's node, or its value if all operands are constants."""
    if all(n[0] == "const" for n in nodes):
        return "const", OPERATIONS[op](*(n[1] for n in nodes))
    return (op, *nodes)


def _value(node) -> Callable[[dict], Any]:
    """Closure that computes an expression from the names in scope."""
    kind = node[0]
    if kind == "const":
        return lambda scope, value=node[1]: value
    if kind == "name":
        return lambda scope, name=node[1]: _look_up(scope, name)
    if kind == "key":
        return lambda scope, of=_value(node[1]), name=node[2]: _look_up(of(scope), name)
    parts, run = [_value(n) for n in node[1:]], OPERATIONS[kind]
    if kind in ("and", "or"):
        stop = kind == "or"
        return lambda scope: first if bool(first := parts[0](scope)) is stop else parts[1](scope)
    return lambda scope: run(*(p(scope) for p in parts))


def _look_up(scope: Any, name: str) -> Any:
    if not isinstance(scope, Mapping) or name not in scope:
        raise TemplateError(f"nothing is named {name!r}")
    return scope[name]


def _statements(tags: list, filters: Filters, until: tuple[str, ...] = ()):
    """Syntax tree of a block, up to one of the tags in ``until``, which is returned too."""
    block = []
    while tags:
        kind, body = tags.pop(0)
        if kind == "print":
            node = _Expression(body, filters).parse()
            kind, body = ("text", str(node[1])) if node[0] == "const" else ("print", node)
        if kind != "tag":
            if kind == "text" and block and block[-1][0] == "text":
                body = block.pop()[1] + body
            if body:
                block.append((kind, body))
            continue
        word, _, rest = body.strip().partition(" ")
        if word in until:
            return block, word
        if word == "for" and (m := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s(.+)", rest, re.S)):
            inner, _ = _statements(tags, filters, ("endfor",))
            block.append(("for", m[1], _Expression(m[2], filters).parse(), inner))
        elif word == "if":
            test = _Expression(rest, filters).parse()
            yes, end = _statements(tags, filters, ("else", "endif"))
            no = _statements(tags, filters, ("endif",))[0] if end == "else" else []
            if test[0] == "const":
                block.extend(yes if test[1] else no)
            else:
                block.append(("if", test, yes, no))
        elif word == "generation":
            block.append(("generation", _statements(tags, filters, ("endgeneration",))[0]))
        else:
            raise TemplateError(f"unknown tag {body.strip()!r}")
    if until:
        raise TemplateError(f"missing {' or '.join(until)}")
    return block, ""


def _writer(block) -> Callable[[dict, bool, list], None]:
    """Closure that appends a block's pieces to a list."""
    steps = []
    for node in block:
        if node[0] == "text":
            steps.append(lambda scope, learn, out, text=node[1]: out.append((text, learn)))
        elif node[0] == "print":
            steps.append(lambda scope, learn, out, value=_value(node[1]): out.append((str(value(scope)), learn)))
        elif node[0] == "generation":
            steps.append(lambda scope, learn, out, inner=_writer(node[1]): inner(scope, True, out))
        elif node[0] == "if":
            test, yes, no = _value(node[1]), _writer(node[2]), _writer(node[3])
            steps.append(lambda scope, learn, out, t=test, y=yes, n=no: (y if t(scope) else n)(scope, learn, out))
        else:
            def repeat(scope, learn, out, name=node[1], items=_value(node[2]), inner=_writer(node[3])):
                for item in items(scope):
                    inner({**scope, name: item}, learn, out)
            steps.append(repeat)

    def write(scope, learn, out):
        for step in steps:
            step(scope, learn, out)
    return write


def compile_template(source: str, filters: Filters | None = None) -> Callable[..., Iterable[Piece]]:
    """A function of the template's names that returns the rendered pieces in order."""
    tags, at = [], 0
    for m in TAG.finditer(source):
        tags += [("text", source[at:m.start()]), ("print", m[1]) if m[1] is not None else ("tag", m[2])]
        at = m.end()
    write = _writer(_statements([*tags, ("text", source[at:])], filters or {})[0])

    def render(**names):
        out: list[Piece] = []
        write(names, False, out)
        return out
    return render
