"""Chat formatting with compiled templates.

A template is text with three kinds of marks::

    {{ expression }}
    {% for turn in turns %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}

Expressions know names, ``a.key``, strings, whole numbers, ``~`` (join as text), ``==``,
``!=``, ``and``, ``or``, ``not`` and the filters of ``FILTERS`` after ``|``.  A key reads a
dictionary and nothing else, and nothing can be called, so a template reaches no Python object.
``parse`` gives a syntax tree, ``fold`` computes its constant parts, and
``compile_template`` turns it into Python closures that write the text and note
the spans between the generation marks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARK = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[~.|()]))""", re.S)
_WORDS = {"and", "or", "not"}


def escape(text: str) -> str:
    """Put a backslash before backslashes and ``<``, so that no text can hold a turn mark."""
    return text.replace("\\", "\\\\").replace("<", "\\<")


def escape_line(text: str) -> str:
    """Like ``escape``, in one line."""
    return escape(text).replace("\n", "\\n")


def unescape(text: str) -> str:
    """What ``escape`` or ``escape_line`` was given."""
    backslash = "\ud800"  # stands for it meanwhile: text in UTF-8 can't hold half a surrogate pair
    return text.replace("\\\\", backslash).replace("\\n", "\n").replace("\\<", "<").replace(backslash, "\\")


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "escape_line": escape_line, "trim": str.strip, "upper": str.upper, "lower": str.lower}

TURN_TEMPLATE = (
    "{% for turn in turns %}<turn>{{ turn.role | escape_line }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
# Possessive: a text of any length is read once, without notes on where to go back to.
_TURN = re.compile(r"<turn>([^<\\\n]*+(?:\\.[^<\\\n]*+)*+)\n([^<\\]*+(?:\\.[^<\\]*+)*+)</turn>\n", re.S)


class TemplateError(ValueError):
    """The template can't be parsed or names something unknown."""


class _Expression:
    """Reads one expression into nested tuples."""

    def __init__(self, source: str) -> None:
        self._tokens, at, source = [], 0, source.strip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:at + 10]!r}")
            self._tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self._tokens.append(("end", ""))

    def read(self) -> tuple:
        out = self._either()
        if self._tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self._tokens[0][1]!r}")
        return out

    def _take(self, *values: str) -> str | None:
        kind, value = self._tokens[0]
        return self._tokens.pop(0)[1] if value in values and kind in ("sign", "name") else None

    def _either(self) -> tuple:
        out = self._both()
        while self._take("or"):
            out = ("or", out, self._both())
        return out

    def _both(self) -> tuple:
        out = self._negated()
        while self._take("and"):
            out = ("and", out, self._negated())
        return out

    def _negated(self) -> tuple:
        return ("not", self._negated()) if self._take("not") else self._compared()

    def _compared(self) -> tuple:
        out = self._joined()
        if sign := self._take("==", "!="):
            out = (sign, out, self._joined())
        return out

    def _joined(self) -> tuple:
        out = self._filtered()
        while self._take("~"):
            out = ("~", out, self._filtered())
        return out

    def _filtered(self) -> tuple:
        out = self._single()
        while self._take("|"):
            kind, name = self._tokens.pop(0)
            if kind != "name" or name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            out = ("filter", name, out)
        return out

    def _single(self) -> tuple:
        kind, value = self._tokens.pop(0)
        if kind == "text":
            return "constant", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), value[1:-1], flags=re.S)
        if kind == "number":
            return "constant", int(value)
        if value == "(":
            out = self._either()
            if not self._take(")"):
                raise TemplateError("missing )")
            return out
        if kind != "name" or value in _WORDS:
            raise TemplateError(f"unexpected {value or 'end'!r}")
        out = ("name", value)
        while self._take("."):
            kind, key = self._tokens.pop(0)
            if kind != "name":
                raise TemplateError("a key must follow the dot")
            out = ("key", out, key)
        return out


def parse(template: str) -> tuple:
    """The template's syntax tree: ``("block", [nodes])``."""
    parts = [p for p in _MARK.split(template) if p]

    def block(*ends: str) -> tuple[tuple, str]:
        nodes = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(("write", _Expression(part[2:-2]).read()))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return ("block", nodes), part[2:-2].strip()
                nodes.append(statement(word, rest.strip()))
            else:
                nodes.append(("write", ("constant", part)))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return ("block", nodes), ""

    def statement(word: str, rest: str) -> tuple:
        if word == "for" and (found := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
            return "for", found[1], _Expression(found[2]).read(), block("endfor")[0]
        if word == "generation" and not rest:
            return "generation", block("endgeneration")[0]
        if word == "if":
            body, end = block("elif", "else", "endif")
            if end.startswith("elif"):
                other = ("block", [statement("if", end[4:].strip())])
            else:
                other = block("endif")[0] if end == "else" else ("block", [])
            return "if", _Expression(rest).read(), body, other
        raise TemplateError(f"unknown statement {word!r}")

    return block()[0]


_VALUES: dict[str, Callable] = {
    "~": lambda a, b: _text(a) + _text(b), "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a,
}


def _text(value: object) -> str:
    return "" if value is None else str(value)


def fold(node: tuple) -> tuple:
    """The same tree with constant expressions computed, constant choices made and neighbouring texts joined."""
    kind = node[0]
    if kind == "block":
        out: list[tuple] = []
        for n in map(fold, node[1]):
            for x in n[1] if n[0] == "block" else [n]:
                if x[0] == "write" and x[1][0] == "constant" and out and out[-1][0] == "write" and out[-1][1][0] == "constant":
                    out[-1] = ("write", ("constant", _text(out[-1][1][1]) + _text(x[1][1])))
                else:
                    out.append(x)
        return "block", out
    node = (kind, *(fold(x) if isinstance(x, tuple) else x for x in node[1:]))
    if kind in _VALUES and all(x[0] == "constant" for x in node[1:]):
        return "constant", _VALUES[kind](*(x[1] for x in node[1:]))
    if kind == "filter" and node[2][0] == "constant":
        return "constant", FILTERS[node[1]](_text(node[2][1]))
    if kind == "if" and node[1][0] == "constant":
        return node[2] if node[1][1] else node[3]
    return node


def _value(node: tuple) -> Callable[[dict], object]:
    """A closure that computes an expression from the names' values."""
    kind = node[0]
    if kind == "constant":
        return lambda names, value=node[1]: value
    if kind == "name":
        return lambda names, name=node[1]: names.get(name)
    if kind == "key":
        inner, key = _value(node[1]), node[2]
        return lambda names: x.get(key) if isinstance(x := inner(names), dict) else None
    if kind == "filter":
        change, inner = FILTERS[node[1]], _value(node[2])
        return lambda names: change(_text(inner(names)))
    parts = [_value(x) for x in node[1:]]
    if kind == "and":
        return lambda names: parts[0](names) and parts[1](names)
    if kind == "or":
        return lambda names: parts[0](names) or parts[1](names)
    return lambda names, do=_VALUES[kind]: do(*(p(names) for p in parts))


class _Output:
    def __init__(self) -> None:
        self.parts, self.length, self.spans = [], 0, []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _writer(node: tuple) -> Callable[[dict, _Output], None]:
    """A closure that writes a node."""
    kind = node[0]
    if kind == "block":
        steps = [_writer(x) for x in node[1]]

        def block(names: dict, out: _Output) -> None:
            for step in steps:
                step(names, out)
        return block
    if kind == "write":
        value = _value(node[1])
        return lambda names, out: out.write(_text(value(names)))
    if kind == "for":
        name, rows, body = node[1], _value(node[2]), _writer(node[3])

        def loop(names: dict, out: _Output) -> None:
            rows_now = rows(names) or []
            for i, row in enumerate(rows_now):
                body(names | {name: row, "loop": {"index": i + 1, "first": i == 0, "last": i == len(rows_now) - 1}}, out)
        return loop
    if kind == "if":
        test, yes, no = _value(node[1]), _writer(node[2]), _writer(node[3])
        return lambda names, out: (yes if test(names) else no)(names, out)
    body = _writer(node[1])

    def generation(names: dict, out: _Output) -> None:
        start = out.length
        body(names, out)
        out.spans.append((start, out.length))
    return generation


def compile_template(template: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from turns (dictionaries with ``role`` and ``text``) to the formatted text and its generation spans."""
    write = _writer(fold(parse(template)))

    def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        write({"turns": turns}, out)
        return "".join(out.parts), out.spans
    return render


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """``conv_id, formatted, loss_spans``: each conversation as one training text.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's rows go by ``turn``, and by role and text
    where turns are equal or NULL (NULL first), and repeated rows stay.  A NULL role or text
    is empty; rows with a NULL ``conv_id`` are one conversation.  ``loss_spans`` are the stretches (start, end, in
    characters) that the model learns to write.  A conversation is one row of the result and has to fit in memory.
    """
    parse(template)  # fail early

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render, key, rows, out = compile_template(template), None, [], []

        def close() -> None:
            if rows:
                text, spans = render(rows)
                out.append((key, text, [{"start": a, "end": b} for a, b in spans]))
                rows.clear()

        def record() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[], [], []]
            out.clear()
            kinds = [pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["conv_id", "formatted", "loss_spans"])

        for b in batches:
            for conv, role, text in zip(*(b.column(i).to_pylist() for i in range(3))):
                if conv != key:
                    close()
                    key = conv
                rows.append({"role": role or "", "text": text or ""})
            yield record()
        close()
        yield record()

    order = ["conv_id", "turn", "role", "text"]
    sorted_turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").repartition("conv_id").sortWithinPartitions(*order)
    return sorted_turns.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a text that ``TURN_TEMPLATE`` wrote."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def digests(formatted: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``, read back from formatted conversations.

    The first digest is over role, line break, text and line break of every turn, the second over the texts under the loss spans.
    """
    @F.arrow_udf("struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long>")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, marks in zip(texts.to_pylist(), spans.to_pylist()):
            turns = read_back(text)
            loss = "".join(unescape(text[m["start"]:m["end"]]) for m in marks)
            sha = [hashlib.sha256(x.encode("utf-8", "replace")).hexdigest() for x in ("".join(f"{r}\n{t}\n" for r, t in turns), loss)]
            out.append({"n_turns": len(turns), "turns_sha256": sha[0], "loss_chars": len(loss), "loss_sha256": sha[1], "formatted_chars": len(text)})
        return pa.array(out, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return formatted.select("conv_id", read("formatted", "loss_spans").alias("r")).select("conv_id", "r.*")
