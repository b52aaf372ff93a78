"""One synthetic article in handwritten HTML layouts that do not appear in the training examples."""

ARTICLE_TEXTS = [
    "Harbour wall to be rebuilt",
    "The council voted on Tuesday to rebuild the harbour wall, which two winters of storms have left cracked"
    " along most of its length. Work is to begin in May.",
    "Boats will moor in the river meanwhile, and the ferry will leave from the old coal quay.",
    "Nobody objected.",
    "The engineers expect the new wall to last a century, provided that the channel is dredged"
    " every few years and the drains behind it are kept clear.",
]
PARAGRAPHS_HTML = "".join(f"<p>{text}</p>" for text in ARTICLE_TEXTS[1:])
BODY = f"<h1>{ARTICLE_TEXTS[0]}</h1>{PARAGRAPHS_HTML}"
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "Sport", "Local weather", "About us")
)
READER_COMMENT = "I have lived beside that wall for forty years and have never once seen anybody come to look at it."
COOKIE_NOTICE = "We use cookies to give you the best experience on our site."
PAGE_HEADER = f"<header><a href=/>The Bugle</a><nav><ul>{NAV_LINKS}</ul></nav></header>"
PAGE_FOOTER = "<footer><p>© 2020 The Bugle. All rights reserved.</p></footer>"
ARTICLE = f"<article>{BODY}</article>"
TEASER = f"<article><h3><a href=/t>Ferry fares to rise</a></h3><p>{COOKIE_NOTICE}</p></article>"


def _page_with_inline_html(inline_html: str) -> str:
    return (
        PAGE_HEADER
        + ARTICLE.replace(" and the ferry", f" {inline_html} and the ferry")
        + PAGE_FOOTER
    )


LAYOUTS = {
    "tags": f"<header><h1>The Bugle</h1><nav><ul>{NAV_LINKS}</ul></nav></header><main><article>{BODY}</article>"
    f'<section id="comments"><h2>Comments</h2><article><b>ann</b><p>{READER_COMMENT}</p></article></section></main>'
    f"<aside><p>{READER_COMMENT}</p></aside><form><label>Email</label><input><button>Join</button></form>"
    "<footer>© Bugle</footer>",
    "names": f'<div class="cookie-bar">{COOKIE_NOTICE}</div><div id="topMenu"><ul>{NAV_LINKS}</ul></div>'
    f'<div class="wrap has-sidebar"><div class="post-body">{BODY}</div>'
    f'<div class="comment"><p>{READER_COMMENT}</p></div>'
    f'<div class="sidebar"><h3>Popular</h3><ul>{NAV_LINKS}</ul></div></div>'
    f'<div id="footer"><p>{COOKIE_NOTICE}</p></div>',
    "insets": "<article>"
    + BODY.replace(
        "</p>", f'</p><div class="advert"><p>{COOKIE_NOTICE}</p></div>', 1
    ).replace("ferry", "<a href=f>ferry</a>")
    + f'<div class="comments"><p>{READER_COMMENT}</p></div></article>',
    "bare": f'<div class="x1"><ul>{NAV_LINKS}</ul></div><div class="x2">{BODY}</div>'
    f'<div class="x3"><h3>More</h3><ul>{NAV_LINKS}</ul></div>'
    '<div class="x4">© 2020 The Bugle. All rights reserved.</div>',
    "table": f"<table><tr><td><ul>{NAV_LINKS}</ul><td>{BODY}"
    "<tr><td>© 2020 The Bugle <a href=/p>Privacy</a></table>",
    "page in a form": f'<form id="aspnetForm">{PAGE_HEADER}{ARTICLE}{PAGE_FOOTER}</form>',
    "article alone in a form": f'<form id="aspnetForm">{ARTICLE}</form>',
    "legal news": f'{PAGE_HEADER}<article class="news legal">{BODY}</article>{PAGE_FOOTER}',
    "open comments": f'{PAGE_HEADER}<article class="post comments-open">{BODY}</article>{PAGE_FOOTER}',
    "sidebar layout": f'{PAGE_HEADER}<div class="layout sidebar-right">{ARTICLE}'
    f"<aside>{TEASER * 2}</aside></div>{PAGE_FOOTER}",
    "sidebar wrap": f'<div class="content-sidebar-wrap">{ARTICLE}</div>',
    "wrap without tags": f'{PAGE_HEADER}<div class="content-sidebar-wrap"><div class="entry">{BODY}</div>'
    f'<div class="sidebar"><p>{READER_COMMENT}</p></div></div>{PAGE_FOOTER}',
    "second-level title": f'<header><h1>The Bugle</h1></header><div class="layout sidebar-left"><article>'
    f"<h2>{ARTICLE_TEXTS[0]}</h2>{PARAGRAPHS_HTML}</article><aside><ul>{NAV_LINKS}</ul></aside></div>{PAGE_FOOTER}",
    "ad-supported shell": f'<div class="ad-wrapper"><div class="menu-push">{PAGE_HEADER}'
    f"<main>{BODY}</main></div></div>",
    "inline advert": _page_with_inline_html(
        "<span class=ad>Cheap boats, today only!</span>"
    ),
    "inline sponsor link": _page_with_inline_html(
        '<a class="sponsored" href=/s>Insure <b>your</b> boat</a>'
    ),
    "hidden words": _page_with_inline_html(
        "<span hidden>never <span>shown</span> to anybody</span>"
    ),
    "unseen by style": _page_with_inline_html(
        '<i style="display: none">copied from elsewhere</i>'
    ),
    "marked word in a sentence": PAGE_HEADER
    + ARTICLE.replace("ferry", '<a class="popup" href=/f>ferry</a>')
    + PAGE_FOOTER,
    "unnamed comments": f"{PAGE_HEADER}<article>{BODY}<section><h2>Comments</h2><p>{READER_COMMENT}</p>"
    f"<p>{READER_COMMENT}</p></section></article>{PAGE_FOOTER}",
    "comments without a section": f"<article>{BODY}<h3>2 responses</h3><p>ann: {READER_COMMENT}</p>"
    "<p>Agreed.</p></article>",
    "mostly comments": f'{PAGE_HEADER}{ARTICLE}<ol class="comment-list">'
    + f"<li><article><p>{READER_COMMENT}</p></article>" * 40
    + "</ol>",
    "titled by its header": f'{PAGE_HEADER}<article><header class="entry-header"><h1>{ARTICLE_TEXTS[0]}</h1></header>'
    f'<div class="entry-content">{PARAGRAPHS_HTML}</div><footer><a href=/n>News</a></footer></article>{PAGE_FOOTER}',
    "related stories": f'{PAGE_HEADER}<main>{ARTICLE}<div class="related">{TEASER * 3}</div></main>{PAGE_FOOTER}',
    "consent dialog": f'<div role="dialog"><h2>Your privacy</h2><p>{COOKIE_NOTICE}</p><button>Accept</button></div>'
    f'<div role="navigation"><ul>{NAV_LINKS}</ul></div><div role="main">{BODY}</div>',
    "newsletter and sharing": f'<article>{BODY}<div class="share"><a href=/s>Share</a></div>'
    f"<form><p>{COOKIE_NOTICE}</p><label>Email</label></form></article>",
}
