"""Small input tables covering edge cases and malformed data.

All URLs, pages, tickets and responses, including the corrupted ones, are synthetic test data.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from acervo.schemas import INPUT_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}
SUMMARY = {
    "pergunta_principal": "Como emitir a nota?",
    "analise_pergunta": "Falta o certificado",
    "orientacao_fornecida": "Renovar o certificado",
    "status_resolucao": "Resolvido",
    "roteiro_resolucao": "1. Abrir\n2. Renovar",
}


def write_test_tables(
    folder: Path,
    rows_by_table: dict[str, list[tuple]],
    schemas: dict[str, str] = INPUT_TABLES,
) -> str:
    for name, ddl in schemas.items():
        columns = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def at(days: float) -> datetime:
    """Return a UTC timestamp `days` after midnight on a Saturday, with nonzero microseconds."""
    return datetime(2025, 3, 29, microsecond=123457, tzinfo=UTC) + timedelta(days=days)


def article(body: str) -> str:
    return f'<html><nav>menu</nav><article id="kb-article">{body}</article><p>footer</html>'


def item(link: str, title: str = "Title") -> str:
    return f'<li class="Article"><a href="{link}">{title}</a></li>'


def build_menu_html(*items: str, main: str = "Main", sub: str = "Sub") -> str:
    return f"<ul><li><a>{main}</a><ul><li><a>{sub}</a><ul>{''.join(items)}</ul></li></ul></li></ul>"


def envelope(arguments, custom_id="t-1", model="m1", usage=None, **extra) -> str:
    calls = [
        {"function": {"arguments": arguments}},
        {"function": {"arguments": "ignored"}},
    ]
    usage = usage or {"prompt_tokens": 10, "completion_tokens": 3}
    body = {
        "model": model,
        "usage": usage,
        "choices": [{"message": {"tool_calls": calls}}, 7],
    }
    return json.dumps(
        {"custom_id": custom_id, "response": {"body": body}, "error": None} | extra
    )


def summary(**overrides) -> str:
    return json.dumps(SUMMARY | overrides)


def vector(seed: int, dim: int = 64, near: int | None = None) -> list[float]:
    rng = random.Random(seed)
    noise = [round(rng.gauss(0, 1), 2) for _ in range(dim)]
    return (
        noise if near is None else [a + b / 4 for a, b in zip(vector(near, dim), noise)]
    )


def make_invalid_vectors(dim: int = 64) -> list[list | None]:
    tail = vector(1, dim - 1)
    corrupted = [[value, *tail] for value in (None, math.nan, math.inf, -math.inf)]
    return [None, [], [0.0] * dim, vector(2, dim // 2), *corrupted, [None] * dim]


def tables() -> dict[str, list[tuple]]:
    return {
        "index_pages": _index_pages(),
        "fetch_replies": _fetch_replies(),
        "portal_replies": _portal_replies(),
        "bronze_blobs": _bronze_blobs(),
        "silver_blobs": _silver_blobs(),
        "control_ledger": _control_ledger(),
        "warehouse_rows": _warehouse_rows(),
        "model_replies": _model_replies(),
        "ticket_files": _ticket_files(),
        "ticket_snapshots": _ticket_snapshots(),
        "point_upserts": _point_upserts(),
        "embed_requests": _embed_requests(),
        "search_questions": _search_questions(),
        "relevance_grades": _relevance_grades(),
        "documents": _documents(),
    }


def _index_pages() -> list[tuple]:
    items = [
        item(f"http://h/{name}")
        for name in ("a/12", "a1/2", "old", "late", "dead", "nobody")
    ]
    malformed = (
        '<LI CLASS="x\tArticle"><A HREF="http://h/q?a=1&amp;b=2">é</A> <b>new</b>'
        '<li class="Article">no link<li class="Article"><a>no href</a><li class="article">no'
        '<!-- <li class="Article"><a href="/hidden">x</a> -->'
    )
    return [
        (
            1,
            "p1",
            at(0),
            200,
            build_menu_html(
                *items, item("http://h/gone"), item("http://h/old", "Again")
            ),
        ),
        (
            2,
            "p1",
            at(2),
            200,
            build_menu_html(*items[:3], main="Moved")
            + build_menu_html(item("http://h/late", "New")),
        ),
        (
            3,
            "p1",
            at(2),
            200,
            build_menu_html(*items, malformed, item("///"), item("")),
        ),
        (4, "p1", at(9), 503, build_menu_html(item("http://h/error-page"))),
        (5, "p1", at(1), 200, None),
        (
            6,
            "P1",
            at(1),
            200,
            item("http://h/e\u0301-½_Ω") + "<ul>" + item("http://h/old"),
        ),
        (7, "p2", at(1), None, None),
        (-8, "p3", at(3), 200, ""),
    ]


def _fetch_replies() -> list[tuple]:
    def build_page(*targets: str) -> str:
        return article("".join(f'<a href="{target}">see</a>' for target in targets))

    hidden_links = (
        '<!-- <a href="http://h/no"> --><script>"<a href=\'http://h/no\'>"</script>'
    )
    responses = [
        ("http://h/a/12", 1, 500, "error"),
        (
            "http://h/a/12",
            3,
            200,
            build_page("http://h/a/12", "https://H:8/x?y&amp;z", "/relative"),
        ),
        ("http://h/a/12", 4, 200, article("too late")),
        (
            "http://h/a1/2",
            1,
            200,
            build_page("https://H:8/x?y&z", "HTTP://h/upper") + hidden_links,
        ),
        ("https://H:8/x?y&z", 0, 200, article("attempt zero")),
        (
            "https://H:8/x?y&z",
            5,
            200,
            build_page("http://h/deep", "http://h/old", "http://nowhere"),
        ),
        ("http://h/deep", 1, 200, build_page("http://h/a/12")),
        ("http://h/old", 1, 200, article("new words")),
        ("http://h/same", 1, 200, "<title>other</title>" + article("same")),
        ("http://h/sa.me", 1, 200, article("<b>sa</b>me")),
        ("http://h/gone", 1, 200, "<p>no article"),
        ("http://h/late", 5, 429, None),
        ("http://h/late", 6, 200, article("sixth")),
        ("http://h/dead", 1, 204, ""),
        ("http://h/dead", 5, None, None),
        ("http://h/nobody", 1, 200, None),
        ("no scheme", 2, 429, "slow down"),
        ("", 1, None, None),
        ("x://?q://h", 1, 200, ""),
    ]
    rows = [(url, n, at(n / 50), status, body) for url, n, status, body in responses]
    return rows + rows[::3]


def _portal_replies() -> list[tuple]:
    links = [item(f"http://h/{name}") for name in ("old", "a/12", "a1/2", "new", "new")]
    responses = [
        (
            "p1",
            1,
            200,
            build_menu_html(*links, '<li class="Article">no link', item("")),
        ),
        ("p1", 2, 200, build_menu_html(item("http://h/never-seen"))),
        ("P1", 1, 503, build_menu_html(*links)),
        ("p2", 2, 200, build_menu_html(*links)),
        ("p4", 1, 200, None),
        ("p5", 1, None, None),
        ("p6", 1, 200, build_menu_html(*links[2:])),
        ("", 1, 204, ""),
    ]
    rows = [(url, n, at(20), status, body) for url, n, status, body in responses]
    return rows + rows[::2]


def _bronze_blobs() -> list[tuple]:
    rating = '<div class="a rating-box-form"><div>x</div>y</div>'
    pages = {
        "bronze/httphold/httphold.html": article("<h1>Old</h1><p>words"),
        "bronze/httphsame/httphsame.html": article("same"),
        "bronze/httphgone/httphgone.html": article(
            f"A{rating}B<span class=rating-box-form>C"
        ),
        "bronze/b/index.html": article("written first"),
        "bronze/a/index.HTML": article("least path"),
        "bronze/c/index.html": article("third"),
        "bronze/a/httpha12.html": article("competes with a download"),
        "bronze/spaces.html": article(
            "a<b> \t</b>\r\n <!-- c --> <pre> \n <i>  </i></pre>&#32;&#32;"
        ),
        "bronze/refs.html": article(
            "&amp;lt; &#xE9; &nbsp;<script>a<b</script><style>p{}</style>1 < 2"
        ),
        "bronze/stray.html": "<div><ARTICLE ID=kb-article></b>a<br>b<hr/><p/>c</div>outside",
        "bronze/two.html": f"<article id='KB-article'>no</article>{article('one')}{article('two')}",
        "bronze/cut.html": f"<div class=rating-box-form><article id=kb-article>x<p>y{rating[:-6]}",
        "bronze/null.html": None,
        "bronze/.html": article("😀"),
        "bronze/done.html": article("has a text already"),
        "bronze/notes.html\n": article("not a page"),
        "bronze/meta.json": "{}",
    }
    return [
        (path, at(day), None, html) for day, (path, html) in enumerate(pages.items())
    ]


def _silver_blobs() -> list[tuple]:
    contents = {
        "silver/done.txt": None,
        "silver/httphold.txt": "Licença antiga".encode(),
        "silver/a/leia-me.txt": b"\xef\xbb\xbfcom marca\r\n",
        "silver/b/leia-me.txt": b"outro",
        "silver/a/twin.TXT": "😀".encode() * 600 + b"x" * 400 + b" licen",
        "silver/b/twin.TXT": "LICENÇA".encode(),
        "silver/blank.txt": "\u00a0\t\u2003\n".encode(),
        "silver/mark only.txt": b"\xef\xbb\xbf",
        "silver/latin.txt": "ação".encode("latin-1"),
        "silver/empty.txt": b"",
        "silver/lost.txt": b"never loaded",
        'silver/ a, "b" 100%20 é+[x]{y}*?.txt': b"odd name",
        "silver/_hidden/.dot:colon#.txt": b"hidden",
        "silver/line\nbreak.txt": b"break",
        "silver/1/2/3/4/5/deep.txt": b"deep",
        "silver/packed.txt.gz": b"not listed",
        "silverware.txt": b"string prefix",
        "other/else.txt": b"another prefix",
    }
    return [(path, at(5), None, content) for path, content in contents.items()]


def _control_ledger() -> list[tuple]:
    edge_case_names = [
        " a ",
        'q"uo,te',
        "a\r\nb",
        "a\rb",
        "\n",
        "#x",
        "\\",
        'x\\"',
        "\ufeffx",
        "file_name",
    ]
    return [
        ("leia-me.txt", "sistema", at(1)),
        ("leia-me.txt", "sistema", at(1)),
        ("leia-me.txt", None, at(4)),
        ("leia-me.txt", "legislacao", at(4)),
        ("httphold.txt", "legislacao", at(5)),
        ("httphold.txt", "Sistema", None),
        ("lost.txt", "sistema", None),
        ("done.txt", "", at(0)),
        ("twin.txt", "sistema", at(6)),
        (None, None, None),
        (None, "sistema", at(1)),
        ("", " ", at(8)),
        *((name, name, at(day)) for day, name in enumerate(edge_case_names)),
    ]


def _warehouse_rows() -> list[tuple]:
    valid = json.dumps(vector(1, 768))
    invalid = [json.dumps(values) for values in make_invalid_vectors(768)]
    invalid += [
        None,
        "",
        valid[:-1],
        valid + "]",
        valid + " x",
        f"[{valid}]",
        valid.replace("1.29", '"1"'),
    ]
    rows = [
        ("leia-me.txt", "silver/a/leia-me.txt", None, valid, "first"),
        (
            "leia-me.txt",
            "silver/a/leia-me.txt",
            "sistema",
            json.dumps(vector(2, 768)),
            None,
        ),
        (
            "leia-me.txt",
            "silver/a/leia-me.txt",
            "sistema",
            json.dumps(vector(3, 768)),
            "same",
        ),
        (
            "leia-me.txt",
            "silver/a/leia-me.txt",
            "sistema",
            json.dumps([0] * 768),
            "zero",
        ),
        ("httphold.txt", "silver/httphold.txt", "legislacao", f" {valid}\n", "same"),
        ("copy.txt", "silver/copy.txt", "legislacao", valid, ""),
        (
            "whole.txt",
            "silver/whole.txt",
            "Sistema",
            json.dumps([1, -2] * 384),
            "integers",
        ),
        ("blank.txt", "silver/blank.txt", "sistema", "[]", "\u00a0"),
    ]
    rows += [
        (f"{n}.txt", f"silver/{n}.txt", "sistema", text, "bad")
        for n, text in enumerate(invalid)
    ]
    return rows + rows[1:4]


def _model_replies() -> list[tuple]:
    def build_label_body(text) -> str:
        return json.dumps(
            {"candidates": [{"content": {"parts": [{"text": text}, 1]}}, "second"]}
        )

    def build_embed_body(values) -> str:
        return json.dumps({"other": {"a": [1]}, "embedding": {"values": values}})

    embed = build_embed_body(vector(5, 768))
    label = build_label_body(" LEGISLAÇÃO ou sistema\n")
    empty_bodies = [None, "", "null", "[]", "{}"]
    embed_bodies = [
        build_embed_body(v)
        for v in ([], [1, 2.5e-3], [1, None], [1, "2"], [True], [[1]], 1, [math.nan])
    ]
    embed_bodies += [
        embed[:-1],
        embed + "}",
        f"{embed},{embed}",
        f"[{embed}]",
        embed.replace('"', "'"),
    ]
    embed_bodies += [
        '{"embedding":{"values":[1],"values":[2]}}',
        '{"embedding":{"values":[1]},"x":tru}',
    ]
    label_bodies = [
        build_label_body(text)
        for text in ("Sistema.", "outro", "", 7, None, ["legisla"])
    ]
    label_bodies += [
        label[:-1],
        label + " x",
        label.replace('"', "'"),
        '{"candidates":[]}',
    ]
    calls = [
        ("silver/a/leia-me.txt", "embed", 200, embed),
        ("silver/b/leia-me.txt", "classify", 399, label),
        ("silver/a/twin.TXT", "embed", 200, embed),
        ("silver/a/twin.TXT", "embed", 400, embed),
        ("silver/a/twin.TXT", "classify", 200, label),
        ("silver/b/twin.TXT", "embed", 200, build_embed_body([0.5, 1e-4])),
        ("silver/b/twin.TXT", "classify", None, label),
        ("silver/blank.txt", "embed", 200, embed),
        ("silver/blank.txt", "classify", 200, label),
        ("silver/lost.txt", "Embed", 200, embed),
        *(
            (f"silver/{n}.txt", "embed", 200, body)
            for n, body in enumerate(empty_bodies + embed_bodies)
        ),
        *(
            (f"silver/{n}.txt", "classify", 200, body)
            for n, body in enumerate(empty_bodies + label_bodies)
        ),
    ]
    rows = [
        (n, path, endpoint, at(n / 9), status, body)
        for n, (path, endpoint, status, body) in enumerate(calls)
    ]
    return rows + rows[::4]


def _ticket_files() -> list[tuple]:
    valid = envelope(summary())
    empty_values = [None, "", 0, 0.0, -0.0, False, [], {}]
    edge_case_values = [
        " ",
        "0",
        "[]",
        "null",
        12.5,
        3.0,
        True,
        ["😀 é", '\\uD83D "\t'],
        {"z": 1, "a": [None]},
    ]
    texts = [
        valid,
        json.dumps(json.loads(valid), indent=2) + "\r\n",
        envelope(summary(status_resolucao="\u00a0RESOLVIDO\t"), channel="chat"),
        envelope(summary(pergunta_principal="???"), custom_id=None),
        envelope(summary(status_resolucao="NÃO resolvido"), custom_id=5, model=3),
        envelope(
            summary(), "t-2", usage={"prompt_tokens": "9", "completion_tokens": 2.5}
        ),
        envelope(summary()[:-1] + ', "status_resolucao": "last wins"}', "t-3"),
        valid[:-1] + ', "custom_id": "t-4"}',
        envelope(
            json.dumps({"pergunta_principal": "", "Analise_Pergunta": "wrong case"})
        ),
        *(
            envelope(text)
            for text in (
                SUMMARY,
                None,
                "[]",
                summary()[:-1],
                summary() + "}",
                str(SUMMARY),
            )
        ),
        *(
            "",
            "null",
            "{}",
            f"[{valid}]",
            valid[:-1],
            valid + valid,
            f"{valid},1",
            "\ufeff" + valid,
        ),
        '{"response": "text", "custom_id": "t-5", "é": 1, "Z": 2, "😀": 3, "\\uffff": 4}',
        *(envelope(summary(roteiro_resolucao=value), "t-6") for value in empty_values),
        *(
            envelope(summary(status_resolucao=value), f"o-{n}")
            for n, value in enumerate(edge_case_values)
        ),
    ]
    rows = [(f"f{n}.json", at(n % 7 * 0.49), text) for n, text in enumerate(texts)]
    edge_case_names = [
        "cópia de 100%25.json",
        "_under.json",
        ".json",
        "a:b.json",
        "x.JSON",
        "x.json.tmp",
    ]
    return rows + [
        (name, at(0), envelope(summary(), "t-7")) for name in edge_case_names
    ]


def _ticket_snapshots() -> list[tuple]:
    snapshots = [int(at(day).timestamp()) for day in (-9, -8, 0, 1, 2, 3)]
    rows = [
        (snapshots[0], "a.json", "t-1", None, None, None),
        (snapshots[0], "b.json", None, None, None, [math.nan] * 8),
        (snapshots[1], "b.json", None, None, None, [math.nan] * 8),
        (snapshots[1], "f0.json", "t-1", None, "ab", vector(1)),
        (snapshots[1], "gap.json", "t-2", None, "abc", vector(2)),
        (snapshots[2], "f0.json", "t-1", "chat", "ab", vector(1)),
        (snapshots[2], "t-1", None, None, "", vector(3)),
        (
            snapshots[3],
            "gap.json",
            "t-3",
            None,
            "abc",
            [2 * value for value in vector(1)],
        ),
        (snapshots[3], "f1.json", "t-1", "email", "😀\n" * 80, vector(4, near=1)),
        (
            snapshots[3],
            "f15.json",
            "t-9",
            None,
            "kept although the file is empty now",
            [0.0] * 64,
        ),
        (snapshots[4], "gap.json", "t-3", None, "abc", vector(1)),
        (snapshots[4], "f2.json", "t-4", None, "narrow", vector(5, 32)),
        (snapshots[5], "gap.json", "t-3", None, "abd", vector(1)),
        (snapshots[5], "\uffff.json", "t-\uffff", None, None, vector(1)),
        (snapshots[5], "😀.json", "t-😀", None, "ab", vector(1)),
    ]
    for n, values in enumerate(make_invalid_vectors()):
        rows += [
            (snapshot, f"bad{n}.json", f"b-{n}", None, "bad", values)
            for snapshot in snapshots[3:5]
        ]
        rows.append(
            (
                snapshots[2],
                f"bad{n}.json",
                f"b-{n}",
                None,
                "was good",
                vector(n, near=2),
            )
        )
    return rows + [
        (
            snapshots[2 + n % 4],
            f"g{n}.json",
            f"g-{n % 25}",
            None,
            f"issue{n % 5} text {n}",
            vector(n + 9, near=n % 5),
        )
        for n in range(40)
    ]


def _point_upserts() -> list[tuple]:
    payloads = [
        '{"Conteúdo": "a"}',
        '{"Conte\\u00fado": "b\\n"}',
        '{"Conteúdo": 1}',
        None,
        "[]",
    ]
    payloads += [
        '{"conteúdo": "c"}',
        '{"Conteúdo": "d"} x',
        '{"Conteúdo": "e", "Conteúdo": "f"}',
    ]
    upserts = [(2, n, vector(n), payload) for n, payload in enumerate(payloads)]
    upserts += [
        (7, 0, vector(20), None),
        (3, 0, vector(21), payloads[1]),
        (3, 1, vector(22), "{}"),
    ]
    upserts += [(3, 1, vector(23), payloads[0]), (5, 99, None, payloads[0])]
    upserts += [
        (9, n, values, payloads[0]) for n, values in enumerate(make_invalid_vectors())
    ]
    rows = [
        (n, batch, at(-n), point, *rest)
        for n, (batch, point, *rest) in enumerate(upserts)
    ]
    return rows + rows[::2]


def _embed_requests() -> list[tuple]:
    inputs = [
        [],
        [""],
        ["a b", "a b", " "],
        [f"t{n}" for n in range(17)],
        ["a", None],
        [1],
        [["a"]],
    ]
    inputs += [["a " * 8192, "a " * 8192 + "b"], "text", None, {"a": "b"}, '["a"]']
    bodies = [json.dumps({"texts": texts, "other": 1}) for texts in inputs]
    bodies += [
        None,
        "",
        '["a"]',
        '{"Texts": ["a"]}',
        '{"texts": ["a"]} x',
        "{'texts': ['a']}",
    ]
    rows = [(n, at(n), body) for n, body in enumerate(bodies)]
    return rows + rows[1::2]


def _search_questions() -> list[tuple]:
    questions = [
        ("Como emitir a nota?", None, vector(1), vector(1, 768)),
        ("Como emitir a nota?", "sistema", vector(7, near=2), vector(2, 768)),
        ("½", "legislacao", [-value for value in vector(1)], vector(3, 768)),
        ("?! 😀", "unknown", vector(8), vector(4, 768)),
    ]
    questions += [
        (None, None, *pair)
        for pair in zip(
            make_invalid_vectors(), [vector(9, 768), *make_invalid_vectors(768)]
        )
    ]
    return [(n, at(n), *question) for n, question in enumerate(questions)]


def _relevance_grades() -> list[tuple]:
    grades = [(1, "ticket", f"g-{n}", n % 3) for n in range(25)]
    grades += [
        (1, "ticket", "g-2", 0),
        (1, "ticket", "g-7", 3),
        (1, "ticket", "g-17", None),
    ]
    grades += [
        (1, "Ticket", "g-12", 2),
        (1, "ticket", None, 2),
        (99, "ticket", "g-2", 2),
    ]
    grades += [
        (0, "ticket", "deleted", 1),
        (2, "ticket", "g-1", 0),
        (5, "ticket", "g-1", 2),
    ]
    grades += [(0, "article", row[1], n % 3) for n, row in enumerate(_warehouse_rows())]
    rows = [(n, *grade, at(-n)) for n, grade in enumerate(grades)]
    return rows + rows[::2]


def _documents() -> list[tuple]:
    texts = [
        None,
        "",
        " \u00a0\n",
        "...",
        "LICENÇA",
        "a_b c-d ΟΔΟΣ İx e\u0301 ½ 表格",
        "b a",
        "a b",
    ]
    texts += ["😀" * 995 + "licen", "😀" * 996 + "licen", "word " * 30_000 + "last"]
    return [(n, text, None, None, None) for n, text in enumerate(texts)]
