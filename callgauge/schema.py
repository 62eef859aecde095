"""Column names, source headers and fixed vocabularies of scored sales calls.

Calls arrive as spreadsheet exports whose headers are in Ukrainian. Every job in
this package works on the English column names below; values stay as exported.
"""

from __future__ import annotations

# Source header of each of the 39 text columns of a call export, in the sheet's
# usual order, mapped to the column name used throughout this package.
SOURCE_HEADERS: dict[str, str] = {
    "Дзвінок": "call_id",
    "Дата": "call_date",
    "Менеджер": "manager",
    "Телефон_Клієнта": "client_phone",
    "Вх_Вих": "direction",
    "Тип_Дзвінка": "call_type",
    "Тривалість_хв": "duration_min",
    "Посилання_на_аудіо": "audio_url",
    "Готовність": "intent",
    "ROOT_PROBLEM": "root_problem",
    "Результат_Розмови_Заголовок": "result_title",
    "Результат_Розмови": "result_plain",
    "Результат_Розмови_Опис": "result_desc",
    "Зафіксував_Наступний_Крок": "next_step",
    "Спроба_Крос_Селу": "cross_sell_tried",
    "Було_Перемикання": "transferred",
    "Перемикання_Виправдане": "transfer_note",
    "Заперечення_Були": "had_objections",
    "Заперечення_Деталі": "objection_details",
    "Робота_з_запереченнями_Бал": "objection_score",
    "Тон_Розмови": "tone",
    "Hard_Бал": "hard_score",
    "Soft_Бал": "soft_score",
    "Привітання": "greeting",
    "Виявлення_Потреби": "needs_discovery",
    "Експертиза": "expertise",
    "Презентація": "presentation",
    "Крос_сел": "cross_sell",
    "Екосистема": "ecosystem",
    "Закриття": "closing",
    "Привітність": "friendliness",
    "Ввічливість": "politeness",
    "Емпатія": "empathy",
    "Сильні_Сторони": "strengths",
    "Слабкі_Сторони": "weaknesses",
    "Логіка_Аналізу": "rationale",
    "Оцінка_Роботи_Менеджера": "review",
    "Інсайт_для_CEO": "insight",
    "Порада_для_менеджера": "advice",
}

TEXT_COLUMNS: list[str] = list(SOURCE_HEADERS.values())

# Columns a workbook report lacks.
WORKBOOK_MISSING: tuple[str, ...] = ("result_title", "advice")
WORKBOOK_COLUMNS: list[str] = [c for c in TEXT_COLUMNS if c not in WORKBOOK_MISSING]

# Columns without which the executive report cannot be built, in reporting order.
REQUIRED_COLUMNS: list[str] = [
    "call_id", "manager", "intent", "root_problem", "cross_sell_tried", "hard_score",
]

# The ten conversation skills, each scored 0..2.
SKILLS: list[str] = [
    "greeting", "needs_discovery", "expertise", "presentation", "cross_sell",
    "ecosystem", "closing", "friendliness", "politeness", "empathy",
]

# Numeric columns with their score scale (low, high); duration has no scale.
SCORE_SCALES: dict[str, tuple[float, float]] = {
    "hard_score": (0.0, 10.0),
    "soft_score": (0.0, 8.0),
    "objection_score": (0.0, 2.0),
    **{s: (0.0, 2.0) for s in SKILLS},
}
NUMERIC_COLUMNS: list[str] = ["duration_min", "objection_score", "hard_score", "soft_score", *SKILLS]

# Flag values and labels that carry meaning in the reports.
YES = "Так"
NO = "Ні"
SALE = "Немає"  # root_problem of a call that ended in a sale
COLD = "Холодний"  # call type hidden by default
LOW_INTENT = "Low"  # intent hidden by default
COMPLAINT_PREFIX = "Скарга"
NO_CROSS_SELL_REASON = "Відсутність Крос-селу"
REFUSAL_CAUSES: tuple[str, ...] = ("Менеджер", "Ціна", "Наявність", "Термін поставки", "Процес")
REFUSAL_WORD = "Відмова"

# Typed columns of a cleaned call row, in output order.
CLEAN_COLUMNS: list[str] = [
    "export_id", "sheet_row", "call_id", "call_date", "manager", "login", "client_phone",
    "direction", "call_type", "duration_min", "audio_url", "intent", "root_problem", "result",
    "result_desc", "next_step", "cross_sell_tried", "transferred", "transfer_note",
    "had_objections", "objection_details", "objection_score", "tone", "hard_score",
    "soft_score", *SKILLS, "strengths", "weaknesses", "rationale", "review", "insight", "advice",
]
