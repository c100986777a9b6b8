-- The mean length of stay to two places, halves away from zero, in integer arithmetic.
(sign(sum(length_of_stay_days))
    * ((200 * abs(sum(length_of_stay_days)) + count(length_of_stay_days))
       // nullif(2 * count(length_of_stay_days), 0)))::DOUBLE / 100
