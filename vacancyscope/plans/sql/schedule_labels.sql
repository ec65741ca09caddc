-- Each vacancy's schedule name, where it has one.
SELECT id, schedule.name AS schedule_name FROM vacancies
WHERE schedule IS NOT NULL AND schedule.name IS NOT NULL
