-- Each day holds what the last run that covered it saw.
(WITH ${marts_as_of 2022-04-27} FROM interactions WHERE date_interaction NOT BETWEEN '2022-04-27' AND '2022-04-30')
UNION ALL
(WITH ${marts_as_of 2022-04-28} FROM interactions WHERE date_interaction = '2022-04-27')
UNION ALL
(WITH ${marts_as_of 2022-04-29} FROM interactions WHERE date_interaction = '2022-04-28')
UNION ALL
(WITH ${marts_as_of 2022-04-30} FROM interactions WHERE date_interaction IN ('2022-04-29', '2022-04-30'))
