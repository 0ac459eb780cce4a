-- A copy changes nothing.
SELECT * FROM survey_answers
