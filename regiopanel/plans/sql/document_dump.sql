-- The education document dump as it is.
SELECT _id, year, state, state_code, percent_bachelors_or_higher FROM education_docs
