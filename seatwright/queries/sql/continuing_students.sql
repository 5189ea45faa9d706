-- The records of students who want to stay.
SELECT * FROM aluno WHERE continua = 1
