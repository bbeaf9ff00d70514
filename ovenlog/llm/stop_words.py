"""Stop word lists. A text's stop word ratio distinguishes prose from lists, menus and noise."""

# The most common articles, pronouns, prepositions, conjunctions and auxiliary verbs in each language.
STOP_WORDS_BY_LANGUAGE = {
    "en": "a about all an and are as at be been but by can for from had has have he her his i if in into is it its "
    "not of on one or our she so than that the their them there they this to was we were what when which who will "
    "with would you",
    "de": "aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat "
    "ich im in ist mit nach nicht noch oder sich sie sind um und von war wie wir wird zu zum zur",
    "fr": "à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous on ou par pas plus "
    "pour que qui sa se son sont sur un une vous",
    "es": "a al como con de del el en es esta este ha la las le lo los más no o para pero por que se su sus un una y",
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
