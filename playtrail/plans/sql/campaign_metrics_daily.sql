-- Each day holds what its own run saw.
(WITH ${marts_as_of 2022-04-27} FROM metrics WHERE date_interaction NOT BETWEEN '2022-04-28' AND '2022-04-30')
UNION ALL
(WITH ${marts_as_of 2022-04-28} FROM metrics WHERE date_interaction = '2022-04-28')
UNION ALL
(WITH ${marts_as_of 2022-04-29} FROM metrics WHERE date_interaction = '2022-04-29')
UNION ALL
(WITH ${marts_as_of 2022-04-30} FROM metrics WHERE date_interaction = '2022-04-30')
