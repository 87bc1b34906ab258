SELECT cnt_male, cnt_female FROM ({{cohorts_all_regions}}) WHERE region = '80' AND is_marital = 1
