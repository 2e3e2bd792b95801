"""Word lists for detecting person names and generating synthetic ones."""

from __future__ import annotations

from typing import NamedTuple


class Script(NamedTuple):
    """Common given names and synthetic name components for the Unicode script `name`.

    `female_endings` and `male_endings` are given name suffixes, and `endings` are family name suffixes.
    `feminine` is a regex for feminine family name suffixes, for scripts whose languages use them.
    """

    name: str
    female: tuple[str, ...]
    male: tuple[str, ...]
    consonants: str
    vowels: str
    female_endings: tuple[str, ...]
    male_endings: tuple[str, ...]
    endings: tuple[str, ...]
    feminine: str = ""
    feminine_endings: tuple[str, ...] = ()


def _split_words(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# A capitalized word following one of these titles is treated as a name.
FEMALE_TITLES = _split_words(
    "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta госпожа г-жа κυρία"
)
MALE_TITLES = _split_words("Mr Herr Herrn Monsieur Señor Sr господин г-н κύριος")
TITLES = (*FEMALE_TITLES, *MALE_TITLES, "Dr", "Prof")

LATIN = Script(
    "Latin",
    female=_split_words(
        """Aisha Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma Fatima
        Hannah Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria María Marie Mary
        Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula"""
    ),
    male=_split_words(
        """Ahmed Andreas Andrew Antonio Carlos Charles Christopher Daniel David Diego Edward François George
        Giovanni Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel
        Mohammed Nicolas Paul Peter Pierre Rahul Richard Robert Stefan Thomas William Wolfgang"""
    ),
    consonants="bdfghklmnprstv",
    vowels="aeiou",
    female_endings=_split_words("na lia rine tte"),
    male_endings=_split_words("rio las bert dor"),
    endings=_split_words("ley ton man ner rd lez tti nsen"),
)

CYRILLIC = Script(
    "Cyrillic",
    female=_split_words(
        "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия"
    ),
    male=_split_words(
        "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей Юрий"
    ),
    consonants="бвгдзклмнпрст",
    vowels="аеиоу",
    female_endings=_split_words("на лия слава"),
    male_endings=_split_words("мир слав рий"),
    endings=_split_words("нов лев кин нский"),
    feminine="(?:ова|ева|ёва|ина|ына|ая|вна)$",
    feminine_endings=_split_words("нова лева кина нская"),
)

GREEK = Script(
    "Greek",
    female=_split_words(
        "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία"
    ),
    male=_split_words(
        "Αθανάσιος Βασίλειος Γεώργιος Γιάννης Δημήτρης Κωνσταντίνος Νίκος Παναγιώτης Χρήστος"
    ),
    consonants="βγδζκλμνπρστ",
    vowels="αειο",
    female_endings=_split_words("νία λένη"),
    male_endings=_split_words("νίκος λής"),
    endings=_split_words("δάκης τίδης λόπουλος"),
    feminine="(?:ου|η|α)$",
    feminine_endings=_split_words("δάκη τίδη λοπούλου"),
)

SCRIPTS = (LATIN, CYRILLIC, GREEK)
