"""Catalogue of the jobs by name, for the command line and for callers
that pick a job at run time.  Each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from termtally.plans import analytics
from termtally.plans import approx
from termtally.plans import components
from termtally.plans import forecast
from termtally.plans import history
from termtally.plans import impact
from termtally.plans import landing
from termtally.plans import quality
from termtally.plans import reconciliation
from termtally.plans import report_jobs
from termtally.plans import reports
from termtally.plans import resume
from termtally.plans import rooms
from termtally.plans import row_rules
from termtally.plans import suite
from termtally.plans import text_io
from termtally.plans import titles
from termtally.streaming import bursts
from termtally.streaming import jobs as stream_jobs
from termtally.streaming import matches
from termtally.streaming import resent
from termtally.streaming import summaries

JOBS = {
        "read_class_schedule": row_rules.read_class_schedule,
        "read_department_schedule": row_rules.read_department_schedule,
        "located_sections": row_rules.located_sections,
        "located_department_rows": row_rules.located_department_rows,
        "scheduled_sections": row_rules.scheduled_sections,
        "compact_keys": row_rules.compact_keys,
        "with_building": row_rules.with_building,
        "typed_measures": row_rules.typed_measures,
        "normalize_days": row_rules.normalize_days,
        "explode_meetings": row_rules.explode_meetings,
        "course_enrollment": reports.course_enrollment,
        "building_days": reports.building_days,
        "department_rooms": reports.department_rooms,
        "building_capacity": reports.building_capacity,
        "weekday_meetings": reports.weekday_meetings,
        "most_popular_course": reports.most_popular_course,
        "busiest_buildings": reports.busiest_buildings,
        "departments_with_fewest_rooms": reports.departments_with_fewest_rooms,
        "buildings_in_capacity_band": reports.buildings_in_capacity_band,
        "busiest_weekdays": reports.busiest_weekdays,
        "top_courses_per_semester": analytics.top_courses_per_semester,
        "building_weekday_meetings": analytics.building_weekday_meetings,
        "section_fill_rate": analytics.section_fill_rate,
        "over_enrolled_sections": analytics.over_enrolled_sections,
        "capacity_band_histogram": analytics.capacity_band_histogram,
        "course_enrollment_trend": analytics.course_enrollment_trend,
        "department_room_rank": analytics.department_room_rank,
        "day_pattern_frequency": analytics.day_pattern_frequency,
        "room_sharing": analytics.room_sharing,
        "departments_per_building": analytics.departments_per_building,
        "building_days_distribution": analytics.building_days_distribution,
        "semester_summary": analytics.semester_summary,
        "busiest_rooms": analytics.busiest_rooms,
        "course_building_spread": analytics.course_building_spread,
        "building_capacity_ranking": analytics.building_capacity_ranking,
        "weekday_share": analytics.weekday_share,
        "cross_feed_room_gap": analytics.cross_feed_room_gap,
        "read_aggregate": text_io.read_aggregate,
        "write_aggregate": text_io.write_aggregate,
        "write_report": text_io.write_report,
        "malformed_line_quarantine": quality.malformed_line_quarantine,
        "class_feed_profile": quality.class_feed_profile,
        "duplicate_line_report": quality.duplicate_line_report,
        "late_corrections": quality.late_corrections,
        "late_line_impact": impact.late_line_impact,
        "building_code_collisions": quality.building_code_collisions,
        "instructor_load": analytics.instructor_load,
        "semester_spelling_variants": quality.semester_spelling_variants,
        "popular_course_report": report_jobs.popular_course_report,
        "building_weekdays_report": report_jobs.building_weekdays_report,
        "fewest_rooms_report": report_jobs.fewest_rooms_report,
        "capacity_band_report": report_jobs.capacity_band_report,
        "busiest_weekdays_report": report_jobs.busiest_weekdays_report,
        "popular_course_resume": resume.popular_course_resume,
        "building_weekdays_resume": resume.building_weekdays_resume,
        "fewest_rooms_resume": resume.fewest_rooms_resume,
        "capacity_band_resume": resume.capacity_band_resume,
        "busiest_weekdays_resume": resume.busiest_weekdays_resume,
        "course_totals_catch_up": resume.course_totals_catch_up,
        "report_suite_run": suite.report_suite_run,
        "land_class_export": landing.land_class_export,
        "land_department_export": landing.land_department_export,
        "course_enrollment_stream": stream_jobs.course_enrollment_stream,
        "weekday_meetings_stream": stream_jobs.weekday_meetings_stream,
        "building_days_stream": stream_jobs.building_days_stream,
        "department_rooms_stream": stream_jobs.department_rooms_stream,
        "malformed_lines_stream": stream_jobs.malformed_lines_stream,
        "monthly_arrivals_stream": stream_jobs.monthly_arrivals_stream,
        "approx_department_room_counts": approx.approx_department_room_counts,
        "approx_enrollment_quantiles": approx.approx_enrollment_quantiles,
        "approx_heavy_courses": approx.approx_heavy_courses,
        "approx_distinct_courses": approx.approx_distinct_courses,
        "room_sharing_components": components.room_sharing_components,
        "enrollment_forecast": forecast.enrollment_forecast,
        "utilisation_cube": analytics.utilisation_cube,
        "course_offering_runs": analytics.course_offering_runs,
        "room_use_report": rooms.room_use_report,
        "cross_feed_time_clashes": rooms.cross_feed_time_clashes,
        "feed_reconciliation_report": reconciliation.feed_reconciliation_report,
        "enrollment_as_of": history.enrollment_as_of,
        "course_title_variants": titles.course_title_variants,
        "room_count_sketches": summaries.room_count_sketches,
        "resent_lines_stream": resent.resent_lines_stream,
        "feed_match_stream": matches.feed_match_stream,
        "upload_bursts": bursts.upload_bursts,
}
