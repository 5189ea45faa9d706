"""Small seed word lists for name detection. Most names are detected without being listed here."""

FEMININE, UNKNOWN, MASCULINE = 1, 0, -1

# Common given names that are not also ordinary words.
GIVEN_NAMES = {
    FEMININE: """
        Aisha Alice Ana Anna Barbara Beatriz Camila Claudia Elizabeth Emily Emma Fatima Gabriela Isabel Jane Jennifer
        Jessica Julia Laura Linda Lucia Margaret Maria Mary Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula
        Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия
        Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία
        خديجة زينب سارة عائشة فاطمة مريم
        אסתר מרים רבקה רחל
        अनीता प्रिया सीता सुनीता
    """.split(),
    MASCULINE: """
        Ahmed Antonio Carlos Charles Daniel David Francisco George Jacques James João John José Joseph Juan
        Klaus Lucas Michael Miguel Mohammed Paul Pedro Peter Pierre Rahul Richard Robert Thomas William
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей
        Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος
        إبراهيم أحمد خالد محمد محمود يوسف
        אברהם יוסף יעקב משה
        अमित राजेश राहुल सुरेश
    """.split(),
}

# Honorifics that indicate a name. Abbreviations match with or without the trailing period.
TITLES = {
    FEMININE: "Mrs. Ms. Miss Madam Lady Sra. Srta. Dra. Doña Dona Señora Mme. Mlle. Madame Frau Госпожа".split(),
    MASCULINE: "Mr. Sir Lord Sr. Señor Senhor Monsieur Herr Herrn Господин".split(),
    UNKNOWN: "Mx. Dr. Prof. Professor Rev. Доктор".split(),
}
CASELESS_TITLES = {
    FEMININE: "السيدة الآنسة الدكتورة גברת श्रीमती".split(),
    MASCULINE: "السيد الدكتور الأستاذ אדון श्री".split(),
}
TRAILING_TITLES = {
    FEMININE: "女士 小姐 太太".split(),
    MASCULINE: "先生".split(),
    UNKNOWN: "老师 医生 博士 教授 经理 同学 さん 様 씨 님".split(),
}
INTRODUCTIONS = [
    "name is",
    "name:",
    "signed",
    "signed by",
    "written by",
    "me llamo",
    "m'appelle",
    "heiße",
    "nome:",
]
CHINESE_INTRODUCTIONS = "我叫 名叫 姓名： 作者： 记者".split()
GREETINGS = "dear hi".split()

# Particles that can appear between the words of a name.
PARTICLES = "al bin bint da das de del della den der di do dos du el ibn la le ten ter van von zu".split()
CASELESS_PARTICLES = "بن بنت عبد أبو בן".split()

# The most common Chinese and Korean surnames, and characters common in Chinese given names.
CHINESE_SURNAMES = (
    "王李张刘陈杨黄赵吴周徐孙朱胡郭林罗郑梁宋唐韩冯邓曹彭肖董袁潘蒋蔡張劉陳楊趙吳"
)
KOREAN_SURNAMES = "김이박최정강조윤장임"
CHINESE_GIVEN = {
    FEMININE: "芳娜敏静丽艳娟霞秀燕玲婷慧莹雪琳",
    MASCULINE: "伟强磊军勇杰涛超刚鹏辉健俊峰浩龙",
    UNKNOWN: "文明华平宁晨安嘉思远清乐欣晓",
}

# Capitalized words excluded from names: function words, generational suffixes, and place or institution keywords.
FUNCTION_WORDS = """
    about after all also and any are as ask at because before but by call contact dear each for from hello her here hi
    his how however if in is it its later meet my no not now of on or our please she since so some thanks that the
    their then there these they this those to today was we what when where which while who why with yesterday you your
    con el en las los para por una une les des dans pour avec das der die ein eine mit und von
""".split()
GENERATIONAL_SUFFIXES = "jr ii iii iv".split()
PLACE_PREFIXES = "new north south east west san santa são saint st los las fort lake mount port rua rue calle".split()
INSTITUTIONS = """
    agency airport association avenue bank center centre church city college committee company corp corporation council
    county court department foundation gmbh group hospital hotel inc institute island library licence license llc ltd
    ministry museum press project republic river road school society software square station street university
""".split()

# Street types, grouped by whether they follow or precede the street name.
STREET_SUFFIXES = "Street Avenue Ave Road Rd Lane Boulevard Blvd".split()
STREET_PREFIXES = "Rua Avenida Travessa Calle Paseo".split()

# Person names that are treated as dates when they follow a date preposition or are adjacent to a number.
CALENDAR_WORDS = "april may june august mai".split()
DATE_PREPOSITIONS = "in since until during last next early late every im".split()
