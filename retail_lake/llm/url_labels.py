"""A small table of labelled URLs: ordinary sites, and sites whose pages are not wanted as text.

The hosts are made up from words that are common on either kind of site. Companion words, endings,
subdomains and neutral paths are dealt to both kinds alike, so that only the telling words differ.
"""

from __future__ import annotations

import random

ORDINARY_WORDS = """
library museum school university college physics history archive herald courier weather mountain garden cooking bread recipes
pasta kitchen wine coffee book reviews poetry stories film theatre jazz music guitar piano chess football cycling running
sailing swimming tennis skiing travel trains buses airport camping island hotel family parents maths lessons language grammar
dictionary encyclopedia science space astronomy biology chemistry medical heart clinic dentist nurse hospital health animals
dogs cats birds fishing forest climate energy solar electric motor bike wood knitting sewing pottery photo camera design
architecture house furniture hardware software developer python linux database network code standards data statistics
parliament court law tax council fire police village church choir art dance fashion shoes watchmaker tea market cheese bakery
brewery organic flowers trees vet horses zoo park lighthouse harbour shipping steel business economy jobs career union charity
volunteers peace philosophy religion psychology sociology archaeology geology maps genealogy stamps puzzle crossword quiz comics
radio podcast news press observer times star mail echo student alumni research engineering bridges water recycling weekly
bibliothek zeitung nachrichten rathaus schule rezepte wandern bibliotheque journal mairie recettes musee jardin biblioteca
noticias ayuntamiento recetas museo escuela smith miller garcia dubois schneider rossi kelvaro nordfin tessaly orbena mirandel
quelto varnis halden brionet sundry lomara penthor ristan
""".split()

UNWANTED_WORDS = """
casino casinos slots jackpot poker roulette blackjack bingo betting bets gambling lottery kasino wetten apuestas
viagra cialis pills pill meds pharma steroids potenzmittel pastillas replica fake rolex
adult porn porno xxx sex sexy erotic escort webcams nude milf hookup
ads adserver popup banners clicks tracker track tracking affiliate doorway
spam spammer linkfarm farm-links backlinks seo-links bulkmail followers
payday loans quick-cash win-cash win-prizes win get-rich giveaway forex free-money
warez keygen cracks nulled torrents pirate hacked phishing malware
""".split()

COMPANIONS = ("my", "the", "best", "city", "online", "world", "shop", "free", "new", "top", "club", "24", "cheap", "home", "net", "king",
              "farm", "star", "land", "zone")
SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.")
ENDINGS = ("com", "org", "net", "info", "co.uk", "de", "fr", "es", "example.com", "example.org", "example.net")
FOLDERS = ("", "/en", "/de", "/fr", "/es", "/page", "/item", "/a")


def made_up_name(rng: random.Random) -> str:
    """A name of two or three syllables that says nothing about its site."""
    return "".join(rng.choice(("", *"bcdfghklmnprstvwz", "st", "th", "sh", "br", "tr")) + rng.choice("aeiou") + rng.choice(("", *"lmnrst", "nd", "ng"))
                   for _ in range(rng.choice((2, 2, 3))))


def labelled_urls() -> list[tuple[str, str]]:
    """``(url, verdict)``: every word in a few hosts, and in the path of a host that tells nothing.

    Sites with names that say nothing are ordinary.
    """
    rng = random.Random(0)
    rows = []
    names = [made_up_name(rng) for _ in range(240)]
    for verdict, words, hosts_per_word in (("allow", ORDINARY_WORDS + names, 4), ("block", UNWANTED_WORDS, 20)):
        for word in words:
            for i in range(hosts_per_word):
                companion, joint = rng.choice(COMPANIONS), rng.choice(("-", "-", ""))
                host = (word, f"{word}{joint}{companion}", f"{companion}{joint}{word}")[i % 3]
                path = f"{rng.choice(FOLDERS)}/{rng.randrange(1, 10_000)}{rng.choice(('', '/', '.html'))}"
                if i % 4 == 3:
                    host, path = made_up_name(rng), f"/{word}{path}"
                n = len(rows)  # dealt in turn, so that neither kind has more of any
                rows.append((f"http://{SUBDOMAINS[n % 6]}{host}.{ENDINGS[n % 11]}{path}", verdict))
    return rows
