-- Vacancies whose skill list is present (empty lists included).
SELECT count(key_skills) AS with_skill_list FROM vacancies
