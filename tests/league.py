"""A small invented league used by several tests.

Alpha and Beta are in Big East, Gamma in Mountain West; Delta is not in the
team dimension. Players are written id:minutes:points. Player 6 is listed
twice in Alpha 2021-22 (a repeated feed row). Beta skips 2020-21, player 3
transfers, player 2 leaves Alpha and comes back, Delta's previous totals are 0.
"""

import datetime as dt

SEASONS = {
    ("Alpha", "2019-20"): ("1:600:300 2:300:100 3:100:100", 0.5),
    ("Alpha", "2020-21"): ("1:500:400 2:250:50 4:150:30 5:100:20", 0.75),
    ("Alpha", "2021-22"): ("1:700:450 6:300:50 6:300:50", 0.625),
    ("Alpha", "2022-23"): ("6:500:250 7:300:150 2:200:100", 0.375),
    ("Beta", "2019-20"): ("8:400:150 9:600:350", 0.5),
    ("Beta", "2021-22"): ("8:500:200 2:300:200 10:200:100", 0.5),
    ("Beta", "2022-23"): ("11:500:250 12:500:250", 0.25),
    ("Gamma", "2020-21"): ("3:800:400 13:200:100", 0.375),
    ("Gamma", "2021-22"): ("3:600:200 13:400:300", 0.875),
    ("Gamma", "2022-23"): ("13:400:200 4:300:150 14:200:100 15:100:50", 0.5),
    ("Delta", "2021-22"): ("16:0:0", 0.125),
    ("Delta", "2022-23"): ("16:600:300 17:400:200", 0.25),
}

CONFERENCES = {"Alpha": "Big East", "Beta": "Big East", "Gamma": "Mountain West"}

# team, season, roster_size, retention, experience, min_returning, pts_returning
EXPECTED_FACT = [
    ("Alpha", "2019-20", 3, None, 1.0, None, None),
    ("Alpha", "2020-21", 4, 0.5, 1.5, 0.9, 0.8),
    ("Alpha", "2021-22", 2, 0.5, 2.0, 0.5, 0.8),
    ("Alpha", "2022-23", 3, 0.333333, 2.333333, 0.3, 0.1),
    ("Beta", "2019-20", 2, None, 1.0, None, None),
    ("Beta", "2021-22", 3, 0.333333, 2.0, 0.4, 0.3),
    ("Beta", "2022-23", 2, 0.0, 1.0, 0.0, 0.0),
    ("Gamma", "2020-21", 2, None, 1.5, None, None),
    ("Gamma", "2021-22", 2, 1.0, 2.5, 1.0, 1.0),
    ("Gamma", "2022-23", 4, 0.25, 1.75, 0.4, 0.6),
    ("Delta", "2021-22", 1, None, 1.0, None, None),
    ("Delta", "2022-23", 2, 0.5, 1.5, None, None),
]

T0 = dt.datetime(2023, 1, 1)


def tables(spark):
    """roster_entries, player_stats, outcomes DataFrames of the league."""
    ros, st, out = [], [], []
    for (team, season), (players, win) in SEASONS.items():
        seen = set()
        for p in players.split():
            pid, mins, pts = (int(v) for v in p.split(":"))
            ros.append((team, season, pid, f"Player {pid}", str(pid), None, None, None, T0))
            if pid not in seen:
                st.append((team, season, pid, mins, pts, T0))
                seen.add(pid)
        out.append((team, season, 8, int(win * 8), win))
    r = spark.createDataFrame(ros, "team string, season string, player_id bigint, player_name string, "
                                   "jersey string, height string, weight string, class_year string, "
                                   "loaded_at timestamp")
    s = spark.createDataFrame(st, "team string, season string, player_id bigint, minutes bigint, "
                                  "points bigint, reported_at timestamp")
    o = spark.createDataFrame(out, "team string, season string, games int, wins int, win_pct double")
    return r, s, o


# Studied conference names standing in for the league's two conferences.
DIRECTORY_CONFERENCE = {"Big East": "Great Lakes Conference", "Mountain West": "Sierra West Conference"}
HEADERS = ["Name", "Conference", "Division", "Reclass Division", "Public/Private", "HBCU", "Region", "State"]


def _listing_page(rows, last):
    body = "".join(
        f'<tr><td><a href="orgDetail?id={i}">{name}</a></td>'
        f'<td><a href="confDetail?name=x">{conf}</a></td><td>I</td><td>I</td><td>Public</td>'
        f'<td>N</td><td>1</td><td>WI</td></tr>' for i, name, conf in rows)
    cls = "paginate_button next disabled" if last else "paginate_button next"
    head = "".join(f"<th>{h}</th>" for h in HEADERS)
    return (f'<html><head><script>var t="<table>";</script></head><body>'
            f'<table id="dirTable"><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>'
            f'<a id="dirTable_next" class="{cls}">Next</a></body></html>')


def _detail_page(site):
    second = f'<a href="https://www.example.edu/">Main</a><a href="{site}">Athletics</a>' if site else ""
    return ('<html><body><div class="list-group"><a href="mailto:x@example.edu">Email</a></div>'
            f'<div class="list-group">{second}</div></body></html>')


def _roster_page(players, layout):
    if layout == 0:
        head = "<tr><th>#</th><th>Full Name</th><th>Ht.</th><th>Wt.</th><th>Cl.</th></tr>"
        rows = "".join(f"<tr><td>{p}<td>Player&nbsp;{p}<td>6-{p % 12}<td>{180 + p} lbs<td>Fr.</tr>"
                       for p in players)
    else:
        head = "<tr><th>NO.</th><th>NAME</th><th>POS</th><th>HGT.</th><th>WT</th><th>Yr.</th></tr>"
        rows = "".join(f"<tr><td>{p:02d}</td><td><a href='/p/{p}'>Player  {p}</a></td><td>G</td>"
                       f"<td>6&#39;{p % 12}&quot;</td><td></td><td>So.</td></tr>" for p in players)
    staff = "<table class='staff'><tr><th>Name</th><th>Title</th></tr><tr><td>Coach</td><td>Head</td></tr></table>"
    return (f"<html><body><!-- <table><tr><th>Ht.</th></tr><tr><td>x</td></tr></table> -->{staff}"
            f"<table class='roster'><thead>{head}</thead><tbody>{rows}</tbody></table></body></html>")


def write_tables(spark, folder):
    """Write the league as the job input tables (pages rendered as HTML) into ``folder``."""
    r, s, o = tables(spark)
    r.write.parquet(f"{folder}/roster_entries.parquet")
    s.write.parquet(f"{folder}/player_stats.parquet")
    o.write.parquet(f"{folder}/outcomes.parquet")
    teams = [(1, "Alpha", DIRECTORY_CONFERENCE["Big East"]), (2, "Beta", DIRECTORY_CONFERENCE["Big East"]),
             (3, "Gamma", DIRECTORY_CONFERENCE["Mountain West"]), (4, "Zeta", "Other Athletic Association")]
    pages = [
        (10, "seg-a", 1, T0, _listing_page(teams[:2], False)),
        (11, "seg-a", 2, T0, _listing_page(teams[2:], True)),
        (12, "seg-a", 3, T0, _listing_page([(9, "Alpha", "Sierra West Conference")], False)),
        (13, "seg-a", 1, T0 + dt.timedelta(days=3), _listing_page(teams[:2], False)),
    ]
    spark.createDataFrame(pages, "page_id bigint, listing string, page_no int, fetched_at timestamp, html string") \
        .write.parquet(f"{folder}/listing_pages.parquet")
    sites = {1: "http://athletics.alpha.example.edu", 2: "HTTP://beta.example.edu/", 3: None, 4: "https://z.example.edu"}
    details = [(20 + i, f"https://directory.example.org/orgDetail?id={i}", T0, _detail_page(site))
               for i, site in sites.items()]
    details.append(details[0])
    spark.createDataFrame(details, "page_id bigint, url string, fetched_at timestamp, html string") \
        .write.parquet(f"{folder}/detail_pages.parquet")
    spark.createDataFrame([(7, "#aa0000"), (3, "#00bb00"), (5, None)], "ordinal bigint, hex_code string") \
        .write.parquet(f"{folder}/team_colors.parquet")
    spark.createDataFrame([("Beta", "https://beta.example.edu/rosterYEAR", "/", "long")],
                          "team string, template string, prefix string, season_style string") \
        .write.parquet(f"{folder}/url_overrides.parquet")
    caps, pid = [], 100
    for k, ((team, season), (players, _)) in enumerate(SEASONS.items()):
        ids = [int(p.split(":")[0]) for p in players.split()]
        if team == "Delta":
            continue
        caps.append((pid, team, season, 1, "u", T0, None))
        caps.append((pid + 1, team, season, 2, "u", T0 + dt.timedelta(minutes=1), _roster_page(ids, k % 2)))
        caps.append((pid + 2, team, season, 3, "u", T0 + dt.timedelta(minutes=2), _roster_page([99], 0)))
        pid += 3
    spark.createDataFrame(caps, "page_id bigint, team string, season string, attempt int, url string, "
                                "fetched_at timestamp, html string").write.parquet(f"{folder}/captures.parquet")
