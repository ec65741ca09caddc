-- The stored vacancy documents, unchanged.
SELECT * FROM vacancies
