"""A small synthetic crawl dataset with many nulls, ties, duplicates, hot keys and deliberately malformed text."""

import random

from crawlshelf.schemas import BOOK_FIELDS
from tests.support import naive
from tests.support.tables import PADDING, SITE, at

HOT_URL = f"{SITE}/tag/"
URLS = [
    *(f"{SITE}/subject/{book_id}/" for book_id in ("1", "2", "007", "10")),
    "https://BOOKS.A.EXAMPLE/subject/1/#top",
    "HTTP://books.a.example:8080/subject/2/?b=1&a=2&&a=1",
    "http://books.a.example:8080/subject/2/?a=1&a=2&b=1",
    "https://m.books.a.example/tag/诗?start=20",
    f"{SITE}/tag/x",
    f"{SITE}/tag/x?start=20",
    f"{SITE}/subject/3",
    f"{SITE}?q=/tag/",
    f"{SITE}#?",
    f"{SITE}/?𠀀=1&～=2",
    "https://ebooks.a.example/tag/",
    "https://books.a.example.promo.test/",
    "https://ÉCOLE.example/É",
    "books.a.example/subject/4/",
    "/go?to=https://Books.A.example/x",
    "javascript:void(0)",
    "https://",
    "",
]

INDEX_BODIES = [
    '<table class="x tagCol"><tr><th><a href="no"></a><td><a href=" x ">x</a><td><a name=n></a><a href="../tag/诗">',
    "<div class=article><div><p>a<p>b</div>"
    '<table><tr><td><a href="//m.books.a.example/tag/诗?start=20"></a></table></div>'
    "<table><tr><td><a href=/aside></a></table>",
    '<table class="tagCol"><td><a href="javascript:x"></a></table><div class="article"><table><td><a href="/no">',
    '<!-- <table class="tagCol"><td><a href="/no"> --><div class="article"></div>',
]
LIST_BODIES = [
    '<li><div class="info"><h2><a href="/subject/1/">a</li><li><h2><a href="/no"></a></h2></li>'
    '<span class="next"><a href="?start=20&amp;"></a></span>',
    "<DIV CLASS='info'><H2><A HREF='https://ads.test/subject/9/'></A><a href=\"mailto:x\"></a><a href=''></a>"
    '</H2></DIV><span class="next"><a href="/tag/x"></a></span>',
    '<div class="info"><h2><a href="/subject/2/#a"></a><a href="/subject/2/"></a></h2></div>'
    '<span class=next><a href="">',
    '<div class="info-box"><h2><a href="/no"></a></h2></div><span class="next"><a href="/no"></a></span>',
]
DETAIL_PARTS = [
    [
        "<h1><span> A &amp;amp; B&#x3000;</span></h1>",
        "<h1>bare</h1>",
        "<h1><span><b>x</b>y</span></h1>",
        "<h1><span> </h1>",
    ],
    [
        '<div id=mainpic><a class="z nbg"><img data-src="no" src=" a?b&amp;c"></a></div>',
        '<div id="mainpic"><img src="no"></div>',
        "",
    ],
    [
        '<div id="info"><span><span class="pl"> 作者</span>: <a>Ann\n Lee</a> / <a> </a><a><i>Bo</i></a></span><br/>'
        '<span class="pl">出版社:</span> <a>P &amp; Q</a> <br><span class="pl">ISBN:</span> 123</div>',
        '<div id="info"><span class="pl">译者:</span> <b>C D</b><span class="pl">丛书:</span> <a href="s"> S </a><br>'
        '<div><span class="pl">出版社:</span><br></div><span class="pl">页数:</span> <i>12</i>\n<br>'
        '<span class="pl">定价:</span> 3</div><br>',
        '<span class="pl">作者:</span> outside<br>',
    ],
    [
        '<strong class="rating_num"> 9.1 </strong>',
        '<strong class="rating_num"></strong>',
        "<strong class=rating_num>--</strong>",
    ],
    [
        '<div class="rating_sum"><a class="rating_people"><span> 12\n</span></a></div>',
        '<a class="rating_people"><span>1,234</span></a>',
        '<div class="rating_sum"><span>共 12345678901 位</span></div>',
        "",
    ],
    [
        '<div class="mod-hd"><h2><a href="x/comments/"><span>全部0条</span></a></h2></div>',
        '<div class="mod-hd"><h2><a href="comments"><span>全部 12 条</span></a><a href="reviews"><span>全部7条</div>',
        '<a href="comments"><span>全部5条</span></a>',
    ],
    [
        '<div id="buyinfo-printed"><ul><li class="paper"><span class="buy-info"><a href="p">¥ 1.00</a></span></li>'
        '<li class="ebook"><span class="buy-info"><a>&yen;2.50</a><a href="e">x</a></span></li></ul></div>',
        '<div id="buyinfo-printed"><li class="ebook"><span class="buy-info"><a href="">¥ 12</a></span></li></div>',
        "",
    ],
    [
        "<script>var h = '<h1><span>no</span></h1>';</script><script>criteria = '7:a|8:s:b|3:/s/|x|7:|7:a';</script>",
        "<script>criteria</script><script>criteria='7:no'</script>",
        "<!-- <script>criteria='7:no'</script> -->",
    ],
]

BOOK_IDS = [
    *map(str, range(1, 40)),
    "007",
    "100",
    "٣",
    "12\n",
    "failed_1",
    "failed_2",
    "failed_3",
    "error_9",
    "unknown_x",
]
BOOK_VALUES = {
    "title": [
        "Élanth",
        "Élanth",
        "VELMOR 1+1",
        "x\nvelmor",
        "雾灯(3)",
        "",
        "未知标题",
        "请求失败",
        "解析出错",
    ],
    "author": ["Ann", "Ann / Bo / Ann", "Bo /  / 未知", " Ann", "未知", ""],
    "translator": ["Bo", "Cy / Di", ""],
    "publisher": ["P &amp; Q", "未知", ""],
    "publish_date": [
        "2011-5",
        "2011年13月",
        "1999.00",
        "20115",
        " 2011",
        "不详",
        "２０１１",
    ],
    "pages": ["320页", "1,024", "12345678901", "x"],
    "price": ["39.00元", "NT$350", "USD 1,299.999", "$", "800円", "1234567890.5"],
    "isbn": [
        "978-7-02-000220-7",
        "7020002 20x",
        "9787020002208",
        "0-306-40615-2",
        "9780306406157",
        "- ",
        "X020002207",
    ],
    "rating_score": ["9.1", "10.0", "9", "09.1", "9.15", "9.1\n", " 8.0", "--", ""],
    "rating_people": [0, -5, 7, 2_147_483_647],
    "url": [HOT_URL, f"{SITE}/x"],
    "crawl_time": [
        "2024-12-31 23:59:59",
        "2025-03-09 02:00:00",
        "2025-03-09 02:00:01",
        "2026-01-01 00:00:00",
        "",
    ],
    "js_tags": [
        [],
        [None],
        ["a", "b", "a", "", None],
        ["b", "a", "B"],
        ["a ", "𠀀", "～"],
        [f"t{n}" for n in range(70)],
    ],
    "comments_count": [0, 3],
    "reviews_count": [0, 1],
}
RULES = [
    (9, "book", "title", 2, "(?s)<h1>(.*?)</h1>", True, "unused default"),
    (8, "book", "title", 1, "<h1><span>([^<]*)", False, "none"),
    (1, "book", "broken", 1, "(unclosed", False, "fallback"),
    (2, "book", "broken", 2, "no group", False, None),
    (3, "book", "score", 1, '"rating_num">(?P<the_score>[^<]*)', False, None),
    (4, "book", "score", 1, "rating_num>(x)?([^<]*)", False, "second"),
    (5, "links", "any", 2, 'href="([^"]*)"', False, None),
    (6, "links", "any", 1, "HREF='([^']*)'", False, None),
    (7, "links", "bad", 1, "[a-", False, None),
]
TERMS = [
    ("élanth", False),
    ("^velmor", False),
    ("1+1", True),
    ("(3", True),
    ("(3", False),
    (r"\)$", False),
    ("", True),
    (None, False),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def random_url() -> str:
        return HOT_URL if rng.random() < 0.35 else pick(URLS)

    def random_timestamp():
        return at(
            pick([0, 600, 900, 1200.000001, 4200, 90_000])
            + pick([0, 0, 2.5, 5, 9.999999, 10, 60, 300])
        )

    def random_status() -> int | None:
        return pick([200, 200, 200, 403, 403, 429, 404, 503, 302, 204, 0, None])

    def random_book() -> dict:
        return {
            field: pick([*BOOK_VALUES.get(field, ["x", "y", ""]), None])
            for field in BOOK_FIELDS
        }

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * 20
        return rng.sample(rows, len(rows))

    def random_page() -> dict:
        kind = pick(["index", "list", "list", "detail", "detail", "detail", "Detail"])
        body = {"index": pick(INDEX_BODIES), "list": pick(LIST_BODIES)}.get(
            kind, "".join(map(pick, DETAIL_PARTS))
        )
        invalid_bodies = [
            None,
            "",
            "书" * 333,
            "书" * 333 + "x",
            PADDING + "验证码",
            PADDING + body[: len(body) // 2].rpartition("<")[0],
        ]
        return {
            "url": random_url(),
            "final_url": pick(
                [None] * 12 + ["https://x/LOGIN", "https://x/login", "https://sec.x/"]
            ),
            "kind": kind,
            "status": 200 if rng.random() < 0.7 else random_status(),
            "html": PADDING + body if rng.random() < 0.75 else pick(invalid_bodies),
            "fetched_at": random_timestamp(),
            "node": "w1",
        }

    pages = [
        row | {"capture_id": n}
        for n, row in enumerate(with_duplicates([random_page() for _ in range(400)]))
    ]
    requests = [
        {
            "request_id": n,
            "url": random_url() if n % 4 else f"{SITE}/subject/{rng.randrange(60)}/",
            "kind": pick(["index", "list", "detail"]),
            "priority": pick([0, 0, 1, -2_147_483_648]),
            "bypass_dedup": rng.random() < 0.3,
            "parent_url": pick([None, random_url()]),
            "queued_at": random_timestamp(),
        }
        for n in range(300)
    ]
    attempts = [
        {
            "event_id": n,
            "request_id": pick([None, 7, rng.randrange(330), rng.randrange(330)]),
            "url": random_url(),
            "kind": "detail",
            "node": pick(["w1", "w1", "w2", "W2"]),
            "ts": random_timestamp(),
            "status": random_status(),
            "error_kind": pick([None] * 8 + ["http", "dns", "timeout", "other", "DNS"]),
            "message": pick([None, "", "two\nlines"]),
            "elapsed_ms": pick([None, rng.randrange(5000)]),
        }
        for n in range(400)
    ]
    records = [
        random_book()
        | {
            "event_id": n,
            "node": pick(["w1", "w1", "w2"]),
            "received_at": random_timestamp(),
            "book_id": pick(
                [
                    "1",
                    "1",
                    pick(BOOK_IDS),
                    pick(BOOK_IDS),
                    pick([None, "", "new", "failed_1"]),
                ]
            ),
            "present": rng.sample(
                [*BOOK_FIELDS, "unheard_of", None], pick([0, 1, 2, 12, 26])
            ),
        }
        for n in range(400)
    ]
    raw_start_urls = [
        HOT_URL.encode(),
        b" \t" + HOT_URL.encode() + b"\r\n",
        b"HTTP://x",
        b"",
        b"x",
        b"http://\xc0\xaf",
        b"http://\xed\xa0\x80",
    ]
    rule_columns = (
        "rule_id",
        "rule_set",
        "field_name",
        "tier",
        "regex",
        "strip_tags",
        "default_value",
    )
    return {
        "crawl_pages": pages,
        "fetch_log": with_duplicates(attempts),
        "queued_requests": requests,
        "start_urls": [
            {"entry_id": n - 5, "raw": pick(raw_start_urls)} for n in range(60)
        ],
        "seen_fingerprints": [
            {"fingerprint": text}
            for text in (
                naive.fingerprint(URLS[0]),
                naive.fingerprint(HOT_URL),
                "stray",
            )
        ],
        "book_catalogue": [
            random_book() | {"book_id": book_id} for book_id in BOOK_IDS
        ],
        "book_records": with_duplicates(records),
        "allowed_domains": [
            {"domain_name": name}
            for name in (
                "Books.A.example",
                "books.a.example",
                "m.books.a.example",
                "",
                " x",
            )
        ],
        "extract_rules": [dict(zip(rule_columns, rule)) for rule in RULES],
        "search_terms": [
            {"term_id": n, "keyword": text, "is_literal": is_literal}
            for n, (text, is_literal) in enumerate(TERMS * 2)
        ],
        "pages": [
            {
                "page_id": n,
                "url": pick([None, random_url()]),
                "html": pick([None, *INDEX_BODIES, *LIST_BODIES]),
            }
            for n in range(80)
        ],
    }
