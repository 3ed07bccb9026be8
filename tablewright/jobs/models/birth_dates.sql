SELECT id, birth_text,
       if(regexp_full_match(birth_text, '\d\d/\d\d/\d{4}') AND birth_text NOT LIKE '%0000',
          try_strptime(birth_text, '%m/%d/%Y'), NULL)::DATE AS birth_date
FROM people
