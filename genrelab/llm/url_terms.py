"""Words in URLs that tell pages unfit for a corpus, by category and language.

General vocabulary of each category, written without regard to any table of
pages. Strict terms have hardly any other use in URLs. Soft terms also occur
in those of harmless pages, such as news about betting. Words that are common
everywhere, or names of places or people, are in neither list. A word that is
the same in several languages stands with the first one.
"""

#: Category, language, strict terms, soft terms. Sites are names that no common word equals.
VOCABULARY = (
    ("adult", "en", """bestiality blowjob blowjobs camgirl camgirls camsex creampie cumshot deepthroat gangbang handjob hentai milf milfs
        nudes porn porno pornos pornography pornstar pornstars sexcam sexcams xxx""",
     "bdsm erotic erotica escort escorts fetish hardcore horny naked nude nudity orgy sex sexy striptease topless"),
    ("adult", "de", "ficken fickfilme nutten pornofilme pornografie sexfilme sexkontakte", "erotik fetisch huren nackt nackte"),
    ("adult", "fr", "partouze pornographie putes salopes", "erotique érotique libertin nue nues sexe"),
    ("adult", "es", "follando pornografia pornografía putas", "desnuda desnudas erotico erótico sexo"),
    ("adult", "it", "pompini pornografico scopate", "erotici nuda nude sesso"),
    ("adult", "sites", """brazzers chaturbate livejasmin pornhub redtube spankbang stripchat xhamster xnxx xvideos youjizz youporn""", ""),
    ("gambling", "en", "", """baccarat bet bets betting blackjack bookmaker bookmakers casino casinos gambling jackpot jackpots poker roulette sportsbook
        sweepstakes wager wagering"""),
    ("gambling", "de", "spielautomaten spielbank", "glücksspiel gluecksspiel sportwetten wetten wettbonus"),
    ("gambling", "fr", "", "bookmakers pronostics"),
    ("gambling", "es", "tragamonedas tragaperras", "apuesta apuestas"),
    ("gambling", "it", "", "scommessa scommesse"),
    ("gambling", "sites", "bet365 betway bwin pokerstars unibet", ""),
    ("drugs", "en", "viagra", "cialis kamagra levitra sildenafil tadalafil tramadol xanax"),
    ("piracy", "en", "warez", "keygen keygens nulled serialz torrent torrents"),
    ("piracy", "sites", "1337x kickasstorrents piratebay rarbg thepiratebay", ""),
    ("advertising", "en", "", "adserver adservers adtracker clickbait spam spammer"),
)
STRICT_TERMS = tuple(sorted({term for _, _, strict, _ in VOCABULARY for term in strict.split()}))
SOFT_TERMS = tuple(sorted({term for _, _, _, soft in VOCABULARY for term in soft.split()} - set(STRICT_TERMS)))
#: Common words of advertising. They say nothing alone or together, but count right behind a soft term, or beside one in the name of a site.
LURES = tuple("bonus bonuses cheap discount free gratis hot kostenlos win".split())
#: Words that join with terms to one word, as in names of sites, and count only there.
JOINING = tuple("best buy cam cams chat clips girls hub live movies my online pics shop tube video videos world you".split())
