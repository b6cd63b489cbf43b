"""Conversations as training text, rendered by compiled templates that mark what the model should learn.

``compile_template`` parses a small template language into a syntax tree,
folds constants, and turns the tree into Python closures:

    text {{ expression }} {% if %} {% elif %} {% else %} {% endif %}
    {% for name in messages %} ... {% endfor %}   (the loop over the turns, once, at the top level)
    {% generation %} ... {% endgeneration %}      (text under the loss mask)

Expressions know string literals, names, ``message.role``, ``==``, ``!=``,
``and``, ``or``, ``not``, ``~`` (joins text), parentheses and ``| escape``,
``| trim``, ``| upper``, ``| lower``.  Names are the loop variable and
``loop.first`` and ``loop.last``.  Nothing else can be reached: templates
cannot call functions, import, or read attributes of Python objects.

A turn needs only its own row and its place, so a conversation is rendered as
a stream of pieces in bounded memory, however many turns it has.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# <|im_start|>, <|im_sep|> and <|im_end|> mark a turn; roles and texts are escaped, so none of them can hold a mark.
TEMPLATE = ("{% for message in messages %}<|im_start|>{{ message.role | escape }}<|im_sep|>"
            "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
            "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")

Render = Callable[[dict], list[tuple[str, bool]]]  # names -> texts, each with whether it is under the loss mask


def escape(text: str) -> str:
    r"""``text`` without any ``<|``: each ``<``, backslashes, ``|`` gets one more backslash.  Reversible."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
TAG = re.compile(r"\{%\s*(.*?)\s*%\}|\{\{\s*(.*?)\s*\}\}", re.S)
TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)?)|(==|!=|[~|()]))")


class TemplateError(ValueError):
    """The template is not in the language."""


class _Expression:
    """Recursive-descent parser of one expression into a tree of tuples, constants folded as they arise."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        while source[at:].strip():
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found[0].strip())
            at = found.end()
        self.tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r} in {source!r}")

    def took(self, *tokens: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in tokens else None

    def either(self):
        left = self.both()
        while self.took("or"):
            left = folded("or", left, self.both())
        return left

    def both(self):
        left = self.negated()
        while self.took("and"):
            left = folded("and", left, self.negated())
        return left

    def negated(self):
        return folded("not", self.negated()) if self.took("not") else self.compared()

    def compared(self):
        left = self.joined()
        sign = self.took("==", "!=")
        return folded(sign, left, self.joined()) if sign else left

    def joined(self):
        left = self.filtered()
        while self.took("~"):
            left = folded("~", left, self.filtered())
        return left

    def filtered(self):
        value = self.single()
        while self.took("|"):
            name = self.tokens.pop(0) if self.tokens else None
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            value = folded(name, value)
        return value

    def single(self):
        if self.took("("):
            inner = self.either()
            if not self.took(")"):
                raise TemplateError("missing )")
            return inner
        token = self.tokens.pop(0) if self.tokens else ""
        if token[:1] in ("'", '"'):
            return ("constant", token[1:-1])
        if not token.isidentifier() and not re.fullmatch(r"\w+\.\w+", token):
            raise TemplateError(f"expected a value, found {token!r}")
        return ("name", token)


OPERATIONS: dict[str, Callable] = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "~": lambda a, b: f"{a}{b}",
                                   "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a, **FILTERS}


def folded(kind: str, *parts):
    """The tree node, or its value where all parts are constants."""
    if all(p[0] == "constant" for p in parts):
        return ("constant", OPERATIONS[kind](*[p[1] for p in parts]))
    return (kind, *parts)


def _value(tree, names: set[str]) -> Callable[[dict], object]:
    """Closure that evaluates an expression tree."""
    kind, *parts = tree
    if kind == "constant":
        return lambda scope: parts[0]
    if kind == "name":
        if parts[0] not in names:
            raise TemplateError(f"unknown name {parts[0]!r}")
        return lambda scope: scope[parts[0]]
    operation, of = OPERATIONS[kind], [_value(p, names) for p in parts]
    return lambda scope: operation(*[f(scope) for f in of])


def _parsed(source: str) -> list:
    """Syntax tree of a template: nested lists of text, output, if, for and generation nodes."""
    root: list = []
    stack = [("", root, root)]  # (what closes it, where new nodes go, the branches of an if)
    at = 0
    for tag in [*TAG.finditer(source), None]:
        text = source[at:tag.start() if tag else len(source)]
        if text:
            stack[-1][1].append(("text", text))
        if tag is None:
            break
        at = tag.end()
        if tag[1] is None:
            tree = _Expression(tag[2]).tree
            stack[-1][1].append(("text", str(tree[1])) if tree[0] == "constant" else ("output", tree))
            continue
        word, _, rest = tag[1].partition(" ")
        if word == "if":
            branches = [(_Expression(rest).tree, [])]
            stack[-1][1].append(("if", branches))
            stack.append(("endif", branches[0][1], branches))
        elif word in ("elif", "else") and stack[-1][0] == "endif":
            branches = stack.pop()[2]
            branches.append((_Expression(rest).tree if word == "elif" else ("constant", True), []))
            stack.append(("endif", branches[-1][1], branches))
        elif word == "generation":
            body: list = []
            stack[-1][1].append(("generation", body))
            stack.append(("endgeneration", body, body))
        elif word == "for" and len(stack) == 1 and (name := re.fullmatch(r"(\w+) in messages", rest)):
            body = []
            root.append(("for", name[1], body))
            stack.append(("endfor", body, body))
        elif word == stack[-1][0]:
            stack.pop()
        else:
            raise TemplateError(f"unexpected {tag[0]!r}")
    if len(stack) > 1:
        raise TemplateError(f"missing {stack[-1][0]}")
    return root


def _rendered(nodes: list, names: set[str], masked: bool = False) -> Render:
    """Closure that renders a list of nodes; neighbouring constant texts are joined, dead branches dropped."""
    steps: list[Render] = []
    fixed = ""
    for kind, *parts in [*nodes, ("end",)]:
        if kind == "text":
            fixed += parts[0]
            continue
        if fixed:
            steps.append(lambda scope, out=[(fixed, masked)]: out)
            fixed = ""
        if kind == "output":
            steps.append(lambda scope, of=_value(parts[0], names): [(str(of(scope)), masked)])
        elif kind == "generation":
            steps.append(_rendered(parts[0], names, True))
        elif kind == "if":
            branches = [(_value(test, names), _rendered(body, names, masked)) for test, body in parts[0]
                        if test[0] != "constant" or test[1]]
            steps.append(lambda scope, branches=branches: next((body(scope) for test, body in branches if test(scope)), []))
    return lambda scope: [piece for step in steps for piece in step(scope)]


def compile_template(source: str) -> Callable[[Iterable[tuple[str, str]]], Iterator[list[tuple[str, bool]]]]:
    """A function from a stream of turns (role, text) to a stream of rendered pieces, one per turn.

    Text before the loop belongs to the first piece, text after it to the last.
    """
    tree = _parsed(source)
    loops = [i for i, node in enumerate(tree) if node[0] == "for"]
    if len(loops) != 1:
        raise TemplateError("a template has one loop over messages")
    _, name, body = tree[loops[0]]
    names = {f"{name}.role", f"{name}.text", "loop.first", "loop.last"}
    before, each, after = _rendered(tree[:loops[0]], set()), _rendered(body, names), _rendered(tree[loops[0] + 1:], set())

    def render(turns: Iterable[tuple[str, str]]) -> Iterator[list[tuple[str, bool]]]:
        turns = iter(turns)
        turn, first = next(turns, None), True
        while turn is not None:
            following = next(turns, None)
            scope = {f"{name}.role": turn[0], f"{name}.text": turn[1], "loop.first": first, "loop.last": following is None}
            yield (before({}) if first else []) + each(scope) + (after({}) if following is None else [])
            turn, first = following, False

    return render


def formatted(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per turn: conv_id, piece (from 0), text, and loss, the ranges of ``text`` under the loss mask.

    The pieces of a conversation joined in order are its formatted text; they
    are neighbours in one partition, in order.  Turns come by ``turn``, nulls
    first, ties by role and text; repeated rows are turns of their own.  Null
    roles and texts count as empty.  An empty table gives no rows; other
    columns are ignored.  No task holds a whole conversation in memory.
    """
    compile_template(template)

    def of_partition(batches):
        render = compile_template(template)
        rows = ((conv, role, text) for batch in batches
                for conv, role, text in zip(*[batch.column(n).to_pylist() for n in ("conv_id", "role", "text")]))
        row, out = next(rows, None), []
        while row is not None:
            conv_id = row[0]

            def turns():
                nonlocal row
                while row is not None and row[0] == conv_id:
                    yield row[1], row[2]
                    row = next(rows, None)

            size = 0
            for number, pieces in enumerate(render(turns())):
                at, loss = 0, []
                for text, masked in pieces:
                    if masked:
                        loss.append({"start": at, "stop": at + len(text)})
                    at += len(text)
                out.append({"conv_id": conv_id, "piece": number, "text": "".join(t for t, _ in pieces), "loss": loss})
                size += at
                if len(out) >= 1000 or size > 2 ** 23:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("text", pa.string()),
                        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
    return (conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(of_partition, "conv_id long, piece long, text string, loss array<struct<start: long, stop: long>>"))


TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.S)


def read_back(pieces: DataFrame) -> DataFrame:
    """What the output of ``formatted`` says, per conversation: its turns, and the text under the loss mask.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line
    feed per turn), loss_chars, loss_sha256 (of all masked text) and
    formatted_chars.  Reads pieces as ``formatted`` leaves them, in order.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def of_partition(batches):
        done, conv_id, turns = [], None, None
        for batch in batches:
            for conv, text, loss in zip(*[batch.column(n).to_pylist() for n in ("conv_id", "text", "loss")]):
                if turns is None or conv != conv_id:
                    if turns:
                        done.append((conv_id, n, turns.hexdigest(), learned, masked.hexdigest(), size))
                    conv_id, n, turns, learned, masked, size = conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0
                for role, said in TURN.findall(text):
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    n += 1
                for span in loss:
                    said = unescape(text[span["start"]:span["stop"]])
                    learned += len(said)
                    masked.update(said.encode())
                size += len(text)
        if turns:
            done.append((conv_id, n, turns.hexdigest(), learned, masked.hexdigest(), size))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)

    return pieces.mapInArrow(of_partition, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                           "loss_sha256 string, formatted_chars long")
